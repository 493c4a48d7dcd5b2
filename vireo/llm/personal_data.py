"""Find and mask personal data with SQL expressions only.

Regular expressions propose spans of each kind; checks such as Luhn and mod-97 confirm them,
and words close by raise the score of kinds that a pattern alone can't tell. Every pattern is
written so that a scan stays linear in the text, however long a run of its characters is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.llm.batches import free_name

NEAR = 40  # characters before and after a match that count as close by
ENOUGH = 0.6


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return (F.length(digits) <= 19) & F.call_function("luhn_check", digits)


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _mod97(value: Column) -> Column:
    """The account number, its first four characters last and letters as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        number = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.when(c == "", rest).otherwise((rest * F.when(number > 9, 100).otherwise(10) + number) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, what confirms a match, and how sure that is."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None = None
    needs: str = ""  # a character that every match holds
    score: float = 1.0
    context: str = ""  # words that add 0.5 to the score


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"), needs="."),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone, needs="+"),
    Kind("iban", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?:(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?|[A-Z0-9]{11,30})(?![A-Z0-9])", _mod97),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3, needs="-",
         context=r"(?i)\b(?:ssn|social security|tax(?:payer)? (?:id|number)|national id)\b"),
)


def _matches(text: Column, kind: Kind) -> Column:
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(F.array().cast("array<string>")) if kind.needs else found


def _score(kind: Kind, gaps: Column, found: Column, i: Column) -> Column:
    """Score of match i; ``gaps`` holds the text before each match and after the last."""
    score = F.lit(kind.score)
    if kind.context:
        near = F.concat_ws(" ", F.right(gaps[i], F.lit(NEAR)), F.left(gaps[i + 1], F.lit(NEAR)))
        score += F.when(near.rlike(kind.context), 0.5).otherwise(0.0)
    return F.when(kind.confirm(found[i]), score).otherwise(0.0) if kind.confirm else score


def _with_matches(docs: DataFrame, text: str, kinds: tuple[Kind, ...]) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """Add the matches of each kind and the text between them, under free names."""
    names = {k.name: (free_name(docs, f"{k.name}_found"), free_name(docs, f"{k.name}_gaps")) for k in kinds}
    value = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({names[k.name][0]: _matches(value, k) for k in kinds})
    return docs.withColumns({names[k.name][1]: F.when(F.size(names[k.name][0]) > 0, F.split(value, k.pattern, -1)) for k in kinds}), names


def find_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``personal_data``: an array of kind, start, end (code points, end exclusive) and score.

    Spans come in the order of ``kinds``, then by start; matches of one kind never overlap. A null
    or empty text has none. A column of the same name is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "personal_data"]
    work, names = _with_matches(docs, text, kinds)

    def spans(kind: Kind) -> Column:
        found, gaps = map(F.col, names[kind.name])
        none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(gaps[i])
            end, score = start + F.length(found[i]), _score(kind, gaps, found, i)
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            kept = F.when(score >= ENOUGH, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), kept.alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), begin, step)["spans"]).otherwise(none)

    return work.select(*columns, F.concat(*map(spans, kinds)).alias("personal_data"))


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, length: str | None = None) -> DataFrame:
    """Replace each confirmed match in the text by its kind in brackets, one kind after another.

    A null text stays null. ``length`` names a column that holds the length of the text and is
    brought up to date, if the table has it. All other columns stay as they are.
    """
    for kind in kinds:
        columns = docs.columns
        work, names = _with_matches(docs, text, (kind,))
        found, gaps = map(F.col, names[kind.name])
        mask = lambda i: F.concat(gaps[i], F.when(_score(kind, gaps, found, i) >= ENOUGH, f"[{kind.name.upper()}]").otherwise(found[i]))
        parts = F.transform(F.sequence(F.lit(0), F.size(found) - 1), mask)
        masked = F.when(F.size(found) > 0, F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))).otherwise(F.col(text))
        docs = work.select(*[masked.alias(c) if c == text else F.col(c) for c in columns])
    return docs.withColumn(length, F.length(text).cast(docs.schema[length].dataType)) if length in docs.columns else docs


def span_digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
