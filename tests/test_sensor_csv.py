"""Reading raw per-participant, per-device sensor CSV files."""

from __future__ import annotations

import math
import os

from tests.support import tables_dir
from vireo.sources.sensor_csv import read_sensor_tree
from vireo.sources.tables import read_table


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_small_tree_with_bad_rows(spark, tmp_path):
    # Made-up sample lines for the test: a header, good rows, and rows that must go.
    _write(str(tmp_path / "part0" / "part0dev1.csv"), [
        "dev,ax,ay,az,gx,gy,gz,mx,my,mz,ts,act",
        "1,0.1,0.2,9.8,1,2,3,10,20,30,1000,1",
        "1,0.1,abc,9.8,1,2,3,10,20,30,1020,1",
        "1,0.3,0.2,9.7,1,2,3,10,20,30,1040,1",
        "1,0.3,,9.7,1,2,3,10,20,30,1060,1",
        "1,NaN,0.2,9.7,1,2,3,10,20,30,1080,2",
    ])
    _write(str(tmp_path / "part2" / "part2dev4.csv"), [
        "header",
        "4,1,1,1,1,1,1,1,1,1,5000,7",
    ])
    rows = sorted(read_sensor_tree(spark, str(tmp_path)).collect(), key=lambda r: (r.recording_id, r.seq))
    assert [(r.participant_id, r.recording_id, r.seq, r.device_id) for r in rows] == [
        (1, 11, 0, 1), (1, 11, 1, 1), (1, 11, 2, 1), (3, 34, 0, 4)]
    assert rows[1].acc_x == 0.3 and rows[1].ts_ms == 1040
    assert math.isnan(rows[2].acc_x) and rows[2].activity == 2


def test_round_trip_of_the_sample_table(spark, tmp_path):
    """Write each recording of the sample table as a CSV file in seq order; reading the
    tree back gives the same rows and order."""
    src = read_table(spark, tables_dir("sf0.001"), "sensor_samples").dropDuplicates(["recording_id", "seq"])
    cols = ["acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z", "mag_x", "mag_y", "mag_z", "ts_ms"]
    ok = src.dropna(subset=cols + ["activity"])
    ok = ok.where(" AND ".join(f"NOT isnan({c}) AND abs({c}) != double('inf')" for c in cols))
    recs = ok.select("recording_id", "participant_id", "device_id").distinct().collect()
    want = {}
    by_file = {}
    for r in ok.orderBy("recording_id", "seq").collect():
        by_file.setdefault(r.recording_id, []).append(r)
    for i, rec in enumerate(sorted(recs, key=lambda r: r.recording_id)):
        p, dev = rec.participant_id - 1, i  # one made-up device number per recording
        lines = ["device,ax,ay,az,gx,gy,gz,mx,my,mz,ts,act"]
        for j, r in enumerate(by_file[rec.recording_id]):
            lines.append(",".join(repr(float(v)) for v in [r.device_id, *[r[c] for c in cols], r.activity]))
            want[((p + 1) * 10 + dev, j)] = (r.device_id, *[r[c] for c in cols], r.activity)
        _write(str(tmp_path / f"part{p}" / f"part{p}dev{dev}.csv"), lines)
    # Small blocks, so that files are split and block offsets are exercised.
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.recording_id, r.seq): (r.device_id, *[r[c] for c in cols], r.activity)
               for r in read_sensor_tree(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want
