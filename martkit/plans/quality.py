"""Column-level cleaning and checking jobs over landed and dimension tables.

These are single projections (or one aggregation) of native expressions: they stay inside
whole-stage code generation and scale with the input without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import arrays, casts, hashing, json, validation
from martkit.functions.dates import parse_mixed_date
from martkit.session import table

EMAIL_QUALITY_FLAGS_SQL = r"""
SELECT email,
  coalesce(email IS NOT NULL AND strpos(email, '@') > 1, false) AS basic_valid,
  regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS pattern_valid
FROM users_raw
"""

CLIENT_ID_UUID_CHECK_SQL = r"""
SELECT client_id,
  regexp_full_match(client_id,
    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AS is_uuid,
  count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS rows
FROM activity_log GROUP BY client_id
"""

EMAIL_PSEUDONYMIZE_SQL = r"""
SELECT user_id,
  sha256(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email_sha256,
  md5(lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))) AS email_md5
FROM learners
"""

LESSON_CODE_EXTRACT_SQL = r"""
SELECT lesson_id,
  nullif(regexp_extract(title, '\[([A-Z]+-[0-9]+)\]', 1), '') AS code,
  nullif(regexp_extract(title, '\[([A-Z]+)-[0-9]+\]', 1), '') AS code_prefix,
  TRY_CAST(nullif(regexp_extract(title, '\[[A-Z]+-([0-9]+)\]', 1), '') AS INTEGER) AS code_number,
  len(list_filter(string_split(title, ' '), lambda x: x <> ''))::INT AS word_count
FROM lessons
"""

RAW_VALUE_CASTS_SQL = r"""
SELECT user_id, age,
  CASE WHEN regexp_full_match(user_id, '[0-9]+')
       AND TRY_CAST(user_id AS HUGEINT) <= 4294967295 THEN TRY_CAST(user_id AS BIGINT) END
       AS user_id_u32,
  coalesce(CASE WHEN regexp_full_match(age, '[0-9]+') AND TRY_CAST(age AS HUGEINT) <= 255
           THEN TRY_CAST(age AS INTEGER) END, 0) AS age_u8_or_zero,
  coalesce(CASE WHEN regexp_full_match(age, '-?[0-9]+')
           AND TRY_CAST(age AS HUGEINT) BETWEEN -2147483648 AND 2147483647
           THEN TRY_CAST(age AS INTEGER) END, -1) AS age_i32_or_default
FROM users_raw
"""

QUIZ_ANSWER_SUMMARY_SQL = r"""
WITH q AS (
  SELECT DISTINCT event_id, payload FROM activity_log
  WHERE event_type = 'quiz_submit' AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.answers') = 'ARRAY'),
a AS (SELECT event_id, TRY_CAST(json_extract(payload, '$.answers') AS BIGINT[]) AS ans,
        (SELECT bool_and(json_type(x) IN ('BIGINT', 'UBIGINT'))
         FROM (SELECT unnest(json_extract(payload, '$.answers[*]')) AS x)) AS ints
      FROM q)
SELECT event_id, len(ans)::INT AS n_answers, list_sort(ans) AS sorted_answers,
  list_reverse_sort(ans) AS sorted_desc, list_sort(list_distinct(ans)) AS distinct_answers,
  list_contains(ans, 0) AS has_zero,
  coalesce(list_bool_and(list_transform(ans, lambda x: x BETWEEN 0 AND 4)), true) AS all_in_range,
  list_filter(ans, lambda x: x > 2)[1] AS first_above_two
FROM a WHERE ans IS NOT NULL AND coalesce(ints, true)
"""


def email_quality_flags(df: DataFrame) -> DataFrame:
    return df.select("email",
                     validation.is_basic_email("email").alias("basic_valid"),
                     validation.is_email_address("email").alias("pattern_valid"))


def email_quality_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_quality_flags(table(spark, tables_dir, "users_raw"))


def client_id_check(events: DataFrame) -> DataFrame:
    """Per distinct device id (null included): UUID shape, distinct users and rows."""
    return (events.groupBy("client_id")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows"))
            .select("client_id", validation.is_uuid("client_id").alias("is_uuid"), "users", "rows"))


def client_id_uuid_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_id_check(table(spark, tables_dir, "activity_log"))


def registration_date_normalize(df: DataFrame) -> DataFrame:
    return df.select(F.col("registration_date").alias("registration_date_raw"),
                     parse_mixed_date("registration_date").alias("registration_date"))


def registration_date_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registration_date_normalize(table(spark, tables_dir, "users_raw"))


def payload_fields(events: DataFrame) -> DataFrame:
    """Typed payload fields with type defaults; non-object payloads give all defaults."""
    parsed = events.select("event_id", "event_type", json.parse("payload").alias("_v"))
    v = F.col("_v")
    obj = F.when(json.is_object(v), v)
    return parsed.select(
        "event_id", "event_type",
        json.extract_int(obj, "$.lesson_id").alias("lesson_id"),
        json.extract_float(obj, "$.score").alias("score"),
        json.extract_bool(obj, "$.passed").alias("passed"),
        json.extract_int_array(obj, "$.answers").alias("answers"))


def activity_payload_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_fields(table(spark, tables_dir, "activity_log"))


def quiz_answer_summary(events: DataFrame) -> DataFrame:
    """Array summaries of the integer answer arrays of submitted quizzes, one per event."""
    events = (events.where(F.col("event_type") == "quiz_submit")
              .select("event_id", "event_type", json.parse("payload").alias("_v")))
    v = F.col("_v")
    t = json.json_type(v, "$.answers")
    arr = F.try_variant_get(v, "$.answers", "array<variant>")
    all_int = F.forall(arr, lambda x: F.coalesce(json.is_integer_type(F.schema_of_variant(x)),
                                                 F.lit(False)))
    answers = F.transform(arr, lambda x: F.try_variant_get(x, "$", "bigint"))
    subs = (events.where(F.col("event_type") == "quiz_submit")
            .select("event_id", F.when(json.is_object(v) & F.coalesce(t.startswith("ARRAY"),
                                                                       F.lit(False)) & all_int,
                                       answers).alias("a"))
            .where(F.col("a").isNotNull())
            .distinct())
    a = F.col("a")
    return subs.select(
        "event_id", F.size(a).alias("n_answers"),
        F.array_sort(a).alias("sorted_answers"), arrays.sorted_desc(a).alias("sorted_desc"),
        arrays.sorted_distinct(a).alias("distinct_answers"),
        arrays.has(a, 0).alias("has_zero"),
        F.forall(a, lambda x: x.between(0, 4)).alias("all_in_range"),
        arrays.first_match(a, lambda x: x > 2).alias("first_above_two"))


def quiz_answer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quiz_answer_summary(table(spark, tables_dir, "activity_log"))


def email_pseudonyms(learners: DataFrame) -> DataFrame:
    e = hashing.normalized_text("email")
    return learners.select("user_id", hashing.sha256_hex(e).alias("email_sha256"),
                           hashing.md5_hex(e).alias("email_md5"))


def email_pseudonymize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return email_pseudonyms(table(spark, tables_dir, "learners"))


def learner_fingerprints(learners: DataFrame) -> DataFrame:
    return learners.select("user_id", hashing.fingerprint(
        "name", "email", "age", "registration_date", "country").alias("fingerprint"))


def learner_row_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learner_fingerprints(table(spark, tables_dir, "learners"))


# Bracketed course code in a title, such as [ABC-123].
CODE_PATTERN = r"\[([A-Z]+)-([0-9]+)\]"


def lesson_codes(lessons: DataFrame) -> DataFrame:
    prefix = F.regexp_extract("title", CODE_PATTERN, 1)
    number = F.regexp_extract("title", CODE_PATTERN, 2)
    found = prefix != ""
    return lessons.select(
        "lesson_id",
        F.when(found, F.concat(prefix, F.lit("-"), number)).alias("code"),
        F.when(found, prefix).alias("code_prefix"),
        F.when(found, number).try_cast("int").alias("code_number"),
        arrays.word_count("title").alias("word_count"))


def lesson_code_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lesson_codes(table(spark, tables_dir, "lessons"))


def raw_value_casts(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id", "age",
        casts.to_unsigned_or_null("user_id", casts.UINT32_MAX).alias("user_id_u32"),
        casts.to_unsigned_or_default("age", casts.UINT8_MAX, 0).cast("int").alias("age_u8_or_zero"),
        casts.to_int32_or_default("age", -1).alias("age_i32_or_default"))


def raw_value_casts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_value_casts(table(spark, tables_dir, "users_raw"))
