"""Patient registry and emergency-visit jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.operators import registry as R
from vireo.session import cut_lineage, scratch_path
from vireo.sources.tables import read_table, write_split


def _records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "patient_records")


def _valid(spark: SparkSession, d: str) -> DataFrame:
    return R.valid_records(_records(spark, d))


def patient_record_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge patient records by the field rules.

    Writes ``records`` (a folder of valid and one of quarantined records, with reasons) and
    ``failures_per_rule``."""
    out = out_dir or scratch_path(spark, "record-quarantine")
    done = write_split(R.validate_records(_records(spark, tables_dir)), f"{out}/records", "valid")
    R.failure_counts(done).write.json(f"{out}/failures_per_rule")
    return done.select("record_id", "valid", "reasons")


def patient_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reading_history(_valid(spark, tables_dir))


def readings_above_systolic(spark: SparkSession, tables_dir: str, limit: int = 140) -> DataFrame:
    return R.readings_above(_valid(spark, tables_dir), limit)


def registry_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.registry_by_name(_valid(spark, tables_dir))


def registry_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid patients and their readings as six-line text blocks.

    Writes text files under ``kind=patient`` and ``kind=reading``."""
    blocks = R.text_blocks(_valid(spark, tables_dir))
    R.write_blocks(blocks, out_dir or scratch_path(spark, "registry-text"))
    return blocks


def registry_text_import(spark: SparkSession, patient_files: str, reading_files: str, out_dir: str | None = None) -> DataFrame:
    """Load text files of six-line patient and reading records; gives each patient and its readings' counts.

    Writes ``patients`` (one folder per status) and ``readings`` (a folder of loaded ones, and one of
    those set aside: incomplete, badly dated, or of a patient that was not loaded)."""
    out = out_dir or scratch_path(spark, "registry-import")
    patients = write_split(R.loaded_patients(spark, patient_files), f"{out}/patients", "status")
    readings = write_split(R.loaded_readings(spark, reading_files, patients), f"{out}/readings", "loaded")
    counts = readings.groupBy("record_id").agg(
        F.count_if("loaded").alias("readings_loaded"), F.count_if(~F.col("loaded")).alias("readings_set_aside"))
    return patients.join(counts, "record_id", "left").fillna(0, ["readings_loaded", "readings_set_aside"])


def patient_merge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find records that describe the same person and merge them.

    Writes ``patients`` (one row per person) and ``readings`` (each person's distinct readings). Gives
    each record's person, and how many records and readings that person has."""
    out = out_dir or scratch_path(spark, "patient-merge")
    records = _records(spark, tables_dir)
    persons = cut_lineage(R.same_person(records))
    R.merged_patients(records, persons).write.parquet(f"{out}/patients")
    R.merged_readings(records, persons).write.parquet(f"{out}/readings")
    counts = spark.read.parquet(f"{out}/readings").groupBy("person_id").agg(F.count("*").alias("readings"))
    people = spark.read.parquet(f"{out}/patients").select("person_id", "records")
    return persons.join(people, "person_id").join(counts, "person_id", "left").select(
        "record_id", "person_id", "records", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


# Reference SQL (DuckDB dialect), written independently of the DataFrame code above.

_CHECKED_SQL = r"""
WITH r AS (SELECT DISTINCT ON (record_id) * FROM patient_records),
c AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(born, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(born, '%d/%m/%Y')::DATE END AS born_d
  FROM r
),
f AS (
  SELECT c.*, list_filter([
    CASE WHEN born_d IS NULL OR year(born_d) NOT BETWEEN 1900 AND 2100 THEN 'born' END,
    CASE WHEN NOT coalesce(regexp_full_match(phone, '[0-9]{9}'), false) THEN 'phone' END,
    CASE WHEN NOT coalesce(regexp_full_match(email, '[^@\r\n]*@[^\r\n]+\.[^.\r\n]+'), false) THEN 'email' END,
    CASE WHEN NOT coalesce(regexp_full_match(id_card, '[0-9]{8}-[0-9]-[A-Za-z0-9]{3}'), false) THEN 'id_card' END,
    CASE WHEN NOT coalesce(regexp_full_match(name, '[A-Za-z ]*'), false) THEN 'name' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM c
)
SELECT *, len(reasons) = 0 AS valid FROM f
"""

PATIENT_RECORD_QUARANTINE_SQL = f"SELECT record_id, valid, reasons FROM ({_CHECKED_SQL})"

_VALID_SQL = f"(SELECT * FROM ({_CHECKED_SQL}) WHERE valid)"

PATIENT_READING_HISTORY_SQL = f"""
WITH x AS (SELECT record_id, unnest(readings) AS r FROM {_VALID_SQL})
SELECT record_id, r.seq AS seq,
       row_number() OVER (PARTITION BY record_id ORDER BY r.seq DESC) AS position,
       CASE WHEN regexp_full_match(r.taken_on, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
            THEN try_strptime(r.taken_on, '%d/%m/%Y')::DATE END AS taken_on,
       r.systolic AS systolic, r.diastolic AS diastolic, r.weight AS weight, r.height AS height
FROM x
"""

READINGS_ABOVE_SYSTOLIC_SQL = f"""
WITH x AS (SELECT record_id, name, unnest(readings) AS r FROM {_VALID_SQL})
SELECT record_id, r.seq AS seq, name, r.systolic AS systolic FROM x WHERE r.systolic > 140
"""

REGISTRY_BY_NAME_SQL = f"""
SELECT record_id, name, born,
       row_number() OVER (ORDER BY encode(name), record_id) AS position
FROM {_VALID_SQL}
"""

VISIT_DURATIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM er_visits)
SELECT visit_id, site_id,
       trunc((epoch_us(start_triage) - epoch_us(arrival)) / 1000.0)::BIGINT AS triage_wait_ms,
       trunc((epoch_us(start_attend) - epoch_us(end_triage)) / 1000.0)::BIGINT AS doctor_wait_ms,
       trunc((epoch_us(end_attend) - epoch_us(arrival)) / 1000.0)::BIGINT AS total_ms
FROM v
"""


SITE_VISIT_STATISTICS_SQL = """
WITH v AS (SELECT DISTINCT * FROM er_visits),
d AS (SELECT *, trunc((epoch_us(start_triage) - epoch_us(arrival)) / 1000.0)::BIGINT AS tw,
             trunc((epoch_us(start_attend) - epoch_us(end_triage)) / 1000.0)::BIGINT AS dw,
             trunc((epoch_us(end_attend) - epoch_us(arrival)) / 1000.0)::BIGINT AS tt FROM v)
SELECT site_id, count(*) AS visits, count(end_triage) AS triaged, count(end_attend) AS attended,
       coalesce(avg(tw) FILTER (WHERE end_triage IS NOT NULL), 0) AS mean_triage_wait_ms,
       coalesce(avg(dw) FILTER (WHERE end_attend IS NOT NULL), 0) AS mean_doctor_wait_ms,
       coalesce(avg(tt) FILTER (WHERE end_attend IS NOT NULL), 0) AS mean_total_ms
FROM d GROUP BY site_id
"""

SITE_BACKLOG_ALERTS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT * FROM er_visits WHERE end_triage IS NOT NULL),
e AS (
  SELECT site_id, end_triage AS event_time, visit_id, 'join' AS event, 1 AS rk, 1 AS delta FROM v
  UNION ALL
  SELECT site_id, start_attend, visit_id, 'leave', 0, -1 FROM v WHERE start_attend IS NOT NULL
),
d AS (
  SELECT *, sum(delta) OVER (PARTITION BY site_id ORDER BY event_time, rk, visit_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS depth,
         row_number() OVER (PARTITION BY site_id ORDER BY event_time, rk, visit_id) AS n
  FROM e
),
s AS (
  SELECT site_id, n, depth > 50 AS overload FROM d WHERE n = 1
  UNION ALL
  SELECT d.site_id, d.n, CASE WHEN d.depth > 50 THEN true WHEN d.depth < 40 THEN false ELSE s.overload END
  FROM s JOIN d ON d.site_id = s.site_id AND d.n = s.n + 1
)
SELECT d.site_id, d.event_time, d.visit_id, d.event, d.depth::BIGINT AS depth, s.overload
FROM d JOIN s USING (site_id, n)
"""

WHITE = r"[ \t\n\x0B\f\r]"

ADMISSION_LINE_EXPANSION_SQL = rf"""
WITH m AS (
  SELECT admission_id, received_at, regexp_extract(text, '^{WHITE}*([^ \t\n\x0B\f\r]+){WHITE}+([+-]?[0-9]+){WHITE}+([+-]?[0-9]+){WHITE}+([+-]?[0-9]+)',
                                                   ['token', 'tri', 'att', 'pri']) AS p
  FROM (SELECT DISTINCT * FROM admission_lines)
),
l AS (
  SELECT admission_id, received_at, p.token AS token, try_cast(p.tri AS INT) AS tri, try_cast(p.att AS INT) AS att, try_cast(p.pri AS INT) AS pri,
         regexp_full_match(p.token, '[+-]?[0-9]+') AS is_group
  FROM m WHERE p.token <> ''
),
n AS (SELECT *, CASE WHEN is_group THEN token::BIGINT ELSE 1 END AS n FROM l WHERE tri IS NOT NULL AND att IS NOT NULL AND pri IS NOT NULL),
g AS (SELECT *, sum(is_group::INT) OVER (ORDER BY received_at, admission_id) AS g FROM n WHERE n > 0),
v AS (SELECT *, unnest(range(1, n + 1)) AS i FROM g)
SELECT row_number() OVER (ORDER BY received_at, admission_id, i) AS visit_no, admission_id,
       CASE WHEN is_group THEN 'Gen-' || g::BIGINT || '-' || i ELSE token END AS name, tri AS triage_ms, att AS attend_ms,
       CASE WHEN pri BETWEEN 1 AND 3 THEN pri ELSE 2 END AS priority, received_at AS arrival
FROM v
"""

VISITS_FROM_LOG_SQL = r"""
WITH l AS (
  SELECT site_id, text, try_cast(log_date || ' ' || substr(text, 2, 8) AS TIMESTAMP) AS moment,
         try_cast(regexp_extract(text, '(?:a processar paciente ID|A atender paciente|Alta paciente) ([0-9]+)|Paciente ID ([0-9]+) enviado para MSQ', 1) AS BIGINT) AS a,
         try_cast(regexp_extract(text, 'Paciente ID ([0-9]+) enviado para MSQ', 1) AS BIGINT) AS b
  FROM er_log_lines WHERE regexp_matches(text, '^\[[0-9]{2}:[0-9]{2}:[0-9]{2}\] \[[^\]]+\] ')
)
SELECT site_id, coalesce(a, b) AS visit_id,
       min(moment) FILTER (WHERE text LIKE '%a processar paciente ID %') AS start_triage,
       min(moment) FILTER (WHERE text LIKE '% enviado para MSQ%') AS end_triage,
       min(moment) FILTER (WHERE text LIKE '%A atender paciente %') AS start_attend,
       min(moment) FILTER (WHERE text LIKE '%Alta paciente %') AS end_attend
FROM l WHERE coalesce(a, b) IS NOT NULL GROUP BY ALL
"""

PATIENT_MERGE_JOB_SQL = r"""
WITH RECURSIVE p AS (SELECT DISTINCT ON (record_id) * FROM patient_records),
k AS (
  SELECT record_id, upper(regexp_replace(id_card, '[^A-Za-z0-9]', '', 'g')) AS card,
    CASE WHEN regexp_full_match(born, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(born, '%d/%m/%Y')::DATE END AS day,
    lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS who
  FROM p),
v AS (
  SELECT record_id, 'c' || card AS value FROM k WHERE length(card) = 12
  UNION ALL SELECT record_id, 'n' || day || who FROM k WHERE year(day) BETWEEN 1900 AND 2100 AND who <> ''),
e AS (SELECT DISTINCT a.record_id AS a, b.record_id AS b FROM v a JOIN v b USING (value)),
reach(a, b) AS (SELECT record_id, record_id FROM p UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b),
person AS (SELECT a AS record_id, min(b) AS person_id FROM reach GROUP BY 1),
r AS (SELECT record_id, unnest(readings) AS x FROM p),
n AS (SELECT person_id, count(*) AS readings FROM (SELECT DISTINCT person_id, x.taken_on, x.systolic, x.diastolic, x.weight, x.height
      FROM r JOIN person USING (record_id)) GROUP BY 1)
SELECT record_id, person_id, count(*) OVER (PARTITION BY person_id) AS records, coalesce(readings, 0) AS readings
FROM person LEFT JOIN n USING (person_id)
"""

SITE_DOCTOR_DEMAND_SQL = """
WITH v AS (SELECT DISTINCT ON (visit_id) * FROM er_visits WHERE start_attend < end_attend),
h AS (SELECT site_id, start_attend AS a, end_attend AS b, unnest(generate_series(date_trunc('hour', start_attend),
        date_trunc('hour', end_attend - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour FROM v),
p AS (SELECT site_id, hour, greatest(a, hour) AS a, least(b, hour + INTERVAL 1 HOUR) AS b FROM h),
k AS (SELECT x.site_id, x.hour, x.a, count(*) AS doctors
      FROM (SELECT DISTINCT site_id, hour, a FROM p) x JOIN p y ON x.site_id = y.site_id AND x.hour = y.hour AND y.a <= x.a AND x.a < y.b
      GROUP BY ALL)
SELECT site_id, hour, count(*) AS visits, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS mean_doctors,
  (SELECT max(doctors) FROM k WHERE k.site_id = p.site_id AND k.hour = p.hour) AS peak_doctors
FROM p GROUP BY site_id, hour
"""
