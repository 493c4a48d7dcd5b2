"""Patient registry: record validation, reading history, listings and text export.

Records carry their readings as an array of structs. Per-record work (ordering the
readings, exploding them) stays inside the row, so it needs no shuffle; only
whole-registry orderings shuffle, by range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.operators.linking import connected_groups, links_by_value
from vireo.operators.ordered import number_rows

# Field rules, as full-string patterns (\z: no trailing newline allowed).
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
PHONE_RULE = r"^[0-9]{9}\z"
EMAIL_RULE = r"^[^@\r\n]*@[^\r\n]+\.[^.\r\n]+\z"
ID_CARD_RULE = r"^[0-9]{8}-[0-9]-[A-Za-z0-9]{3}\z"
NAME_RULE = r"^[A-Za-z ]*\z"
YEAR_RANGE = (1900, 2100)
RULES = ("born", "phone", "email", "id_card", "name")


def parse_day(s: Column) -> Column:
    """A real calendar date written d/M/yyyy, else NULL."""
    return F.when(s.rlike(DATE_SHAPE), F.try_to_date(s, "d/M/yyyy"))


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def validate_records(records: DataFrame) -> DataFrame:
    """Distinct records with ``valid`` and the failed rules in rule order."""
    r = records.dropDuplicates(["record_id"])
    born = parse_day(F.col("born"))
    checks = {
        "born": _ok(born.isNotNull() & F.year(born).between(*YEAR_RANGE)),
        "phone": _ok(F.col("phone").rlike(PHONE_RULE)),
        "email": _ok(F.col("email").rlike(EMAIL_RULE)),
        "id_card": _ok(F.col("id_card").rlike(ID_CARD_RULE)),
        "name": _ok(F.col("name").rlike(NAME_RULE)),
    }
    reasons = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))
    return r.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def failure_counts(checked: DataFrame) -> DataFrame:
    return checked.select(F.explode("reasons").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("records"))


def valid_records(records: DataFrame) -> DataFrame:
    return validate_records(records).where("valid")


def reading_history(valid: DataFrame) -> DataFrame:
    """Every reading of every valid record; position 1 is the highest seq."""
    newest = F.array_sort("readings", lambda a, b: F.when(a["seq"] > b["seq"], -1).when(a["seq"] < b["seq"], 1)
                          .otherwise(0))
    return valid.select("record_id", F.posexplode(newest).alias("__p", "r")).select(
        "record_id", F.col("r.seq").alias("seq"), (F.col("__p") + 1).alias("position"),
        parse_day(F.col("r.taken_on")).alias("taken_on"),
        F.col("r.systolic").alias("systolic"), F.col("r.diastolic").alias("diastolic"),
        F.col("r.weight").alias("weight"), F.col("r.height").alias("height"),
    )


def readings_above(valid: DataFrame, limit: int = 140) -> DataFrame:
    rows = valid.select("record_id", "name", F.explode("readings").alias("r")).where(F.col("r.systolic") > limit)
    return rows.select("record_id", F.col("r.seq").alias("seq"), "name", F.col("r.systolic").alias("systolic")).orderBy(
        F.desc("systolic"), "name", "record_id", "seq")


def registry_by_name(valid: DataFrame) -> DataFrame:
    """Records in binary order of name, ties by record id, with positions from 1."""
    staged = valid.select("record_id", "name", "born", F.lit(0).alias("all"))
    ranked = number_rows(staged, "all", [F.col("name"), F.col("record_id")])
    return ranked.select("record_id", "name", "born", (F.col("at") + 1).alias("position")).orderBy("position")


def same_person(records: DataFrame) -> DataFrame:
    """``record_id`` and ``person_id``, the lowest record id among all records of the same person.

    Records match on twelve letters and digits of the identity card, or on a real birth date and a
    name, whatever the case and spacing. Chains of matches count.
    """
    r = records.dropDuplicates(["record_id"])
    card = F.upper(F.regexp_replace("id_card", "[^A-Za-z0-9]", ""))
    born = parse_day(F.col("born"))
    name = F.lower(F.trim(F.regexp_replace("name", " +", " ")))
    known = F.year(born).between(*YEAR_RANGE) & (name != "")
    values = F.array(F.when(F.length(card) == 12, card), F.when(known, F.concat_ws("|", born.cast("string"), name)))
    claims = r.select(F.col("record_id").alias("id"), F.explode(values).alias("value"))
    groups = connected_groups(links_by_value(claims)).select(F.col("id").alias("record_id"), F.col("root").alias("person_id"))
    return r.select("record_id").join(groups, "record_id", "left").select("record_id", F.coalesce("person_id", "record_id").alias("person_id"))


def merged_patients(records: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person: each field from the lowest record that has one, and the number of records."""
    fields = ["name", "born", "id_card", "phone", "email"]
    filled = lambda c: F.min_by(c, F.when(F.trim(c) != "", F.col("record_id"))).alias(c)
    return records.dropDuplicates(["record_id"]).join(persons, "record_id").groupBy("person_id").agg(
        *map(filled, fields), F.count("*").alias("records"))


def merged_readings(records: DataFrame, persons: DataFrame) -> DataFrame:
    """The distinct readings of each person; readings that differ only in ``seq`` are one."""
    r = records.dropDuplicates(["record_id"]).select("record_id", F.inline("readings")).join(persons, "record_id")
    return r.select("person_id", "taken_on", "systolic", "diastolic", "weight", "height").distinct()


def text_blocks(valid: DataFrame) -> DataFrame:
    """Six-line text blocks: one per patient, one per reading with a real date and no
    NULL value; every line ends with a newline."""
    born = F.date_format(parse_day(F.col("born")), "dd/MM/yyyy")
    patient = valid.select(
        F.lit("patient").alias("kind"), "record_id", F.lit(None).cast("int").alias("seq"),
        F.concat_ws("", *[F.concat(x.cast("string"), F.lit("\n")) for x in
                          (F.col("record_id"), F.col("name"), born, F.col("id_card"), F.col("phone"), F.col("email"))]
                    ).alias("text"),
    )
    r = valid.select("record_id", F.explode("readings").alias("r"))
    day = parse_day(F.col("r.taken_on"))
    fields = [F.col("record_id"), F.date_format(day, "dd/MM/yyyy"), F.col("r.systolic"), F.col("r.diastolic"),
              F.col("r.weight"), F.col("r.height")]
    complete = day.isNotNull()
    for f in fields[2:]:
        complete = complete & f.isNotNull()
    reading = r.where(complete).select(
        F.lit("reading").alias("kind"), "record_id", F.col("r.seq").alias("seq"),
        F.concat_ws("", *[F.concat(x.cast("string"), F.lit("\n")) for x in fields]).alias("text"),
    )
    return patient.unionByName(reading)


def write_blocks(blocks: DataFrame, path: str, per_file: int = 100_000) -> None:
    """Write six-line blocks as text, in a folder for each ``kind`` and files of bounded length."""
    blocks.select("kind", F.regexp_replace("text", r"\n\z", "").alias("text")).write.partitionBy("kind").option(
        "maxRecordsPerFile", per_file).text(path)


def read_fields(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """One row per six-line record of the text files, its lines as string columns.

    A large file is read by many tasks. Lines are counted in each part of a file, which tells how
    many lines come before it, and a line's number says which record and field it is. A record cut
    off at the end of its file has NULL for the lines that it lacks."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"))  # follows the lines of a part
    counts = lines.groupBy("file", "part").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file").orderBy("part")) - F.col("lines")
    numbered = lines.join(counts.select("file", "part", (before - F.col("first")).alias("shift")), ["file", "part"]).select(
        "file", "value", (F.col("id") + F.col("shift")).alias("line"))
    size = F.lit(6)
    field = lambda i: F.max(F.when(F.col("line") % size == i, F.col("value")))
    return numbered.groupBy("file", F.floor(F.col("line") / size).alias("record")).agg(
        *[field(i).alias(name) for i, name in enumerate(names)]).drop("file", "record")


def loaded_patients(spark: SparkSession, path: str) -> DataFrame:
    """Patients of the text files, with status 'loaded', or 'bad_date' if ``born`` is no real date."""
    raw = read_fields(spark, path, ["record_id", "name", "born", "id_card", "phone", "email"])
    rows = raw.withColumn("record_id", F.col("record_id").try_cast("long")).withColumn("born", parse_day(F.col("born")))
    return rows.withColumn("status", F.when(F.col("born").isNull(), "bad_date").otherwise("loaded"))


def loaded_readings(spark: SparkSession, path: str, patients: DataFrame) -> DataFrame:
    """Readings of the text files; ``loaded`` if the patient is, the date is real and no number is missing."""
    numbers = ["systolic", "diastolic", "weight", "height"]
    raw = read_fields(spark, path, ["record_id", "taken_on", *numbers])
    rows = raw.select(F.col("record_id").try_cast("long").alias("record_id"), parse_day(F.col("taken_on")).alias("taken_on"),
                      *[F.col(n).try_cast("int").alias(n) for n in numbers])
    known = patients.where("status = 'loaded'").select("record_id", F.lit(True).alias("__known"))
    complete = F.col("__known").isNotNull()
    for c in ["taken_on", *numbers]:
        complete = complete & F.col(c).isNotNull()
    return rows.join(known, "record_id", "left").withColumn("loaded", complete).drop("__known")
