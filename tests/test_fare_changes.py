"""Fare change job: history invariants over the regular and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import duck, tables_dir
from vireo.plans import transit


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_history_invariants(spark, scale):
    folder = tables_dir(scale)
    rows = transit.fare_change_job(spark, folder).collect()
    ids = [r.fare_id for r in rows]
    assert len(ids) == len(set(ids))
    original = duck(folder).execute("SELECT fare_id, product_id, price, valid_from FROM fares").fetchall()
    by_id = {r.fare_id: r for r in rows}
    for fid, pid, price, vf in original:
        r = by_id[fid]
        assert (r.product_id, r.price, r.valid_from) == (pid, price, vf)
    top = max(f[0] for f in original)
    new = sorted((r for r in rows if r.fare_id > top), key=lambda r: r.fare_id)
    by_product: dict[int, list] = {}
    for r in new:
        by_product.setdefault(r.product_id, []).append(r)
    for pid, chain in by_product.items():
        opens = [r for r in rows if r.product_id == pid and r.valid_to is None]
        assert len(opens) <= 1
        assert chain[-1].valid_to is None or chain[-1] not in opens
    for r in rows:
        assert r.inverted == (r.valid_to is not None and r.valid_to < r.valid_from)
        if r.valid_to is not None and r.fare_id > top:
            later = [x for x in by_product[r.product_id] if x.valid_from == r.valid_to + dt.timedelta(days=1)]
            assert later
