"""Does training work: weight changes beside the sessions in between, and body measurements from free text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger.operators.asof import next_mark
from fitledger.operators.ordered import neighbor_values
from fitledger.plans.clients import valid_progress
from fitledger.plans.sessions import bookings
from fitledger.sources.tables import Tables

#: A word, then white space with one colon at most, then a number; Unicode spaces count.
MEASUREMENT = r"(\p{L}+)[\s\p{Z}]*:?[\s\p{Z}]*([0-9]+(?:\.[0-9]+)?)"
SHORT_FORMS = {"w": "waist", "h": "hips"}


def training_effect(t: Tables) -> DataFrame:
    """Each weigh-in's change since the client's previous one, with the sessions completed in between.

    A session belongs to the first weigh-in at or after its start, so it counts once at most.
    """
    weighed = valid_progress(t).select("progress_id", "client_phone", F.col("date_progress").alias("at"), "weight_client")
    s = t.training_session.where("status = 'Completed'").select("slot_id", "schedule_id", "duration")
    phones = bookings(t).where("client_phone is not null").select("slot_id", "client_phone")
    held = (s.join(phones, "slot_id").join(t.schedule_trainer.select("schedule_id", F.col("start_at").alias("at")), "schedule_id")
            .where("at is not null").select("client_phone", "at", "duration"))
    # Marks of one time are taken by id, so a session falls to the first of them.
    between = (next_mark(held, weighed, "client_phone", "at", "progress_id").where("progress_id is not null").groupBy("progress_id")
               .agg(F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("minutes")))
    pairs = neighbor_values(weighed, "client_phone", "at", "progress_id", F.to_date("at"), ["at", "weight_client"]).where("prev_at is not null")
    return pairs.join(between, "progress_id", "left").select(
        "progress_id", "client_phone", F.col("prev_at").alias("previous_at"), F.col("at").alias("measured_at"),
        (F.col("weight_client") - F.col("prev_weight_client")).cast("decimal(6,2)").alias("weight_change"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), F.coalesce("minutes", F.lit(0)).cast("decimal(20,2)").alias("minutes"))


def body_measurements(t: Tables) -> DataFrame:
    """Centimetres per body part from the notes of each weigh-in, and the change since the last time.

    A measurement is a word followed by a number of up to three digits and one decimal, as in
    'Waist: 84cm' or 'W84 H101.5'.  The first mention of a part counts.  Rows without a client or
    time have no change and are not the last time of any other.
    """
    text = F.col("measurements_client")
    word, number = (F.regexp_extract_all(text, F.lit(MEASUREMENT), F.lit(i)) for i in (1, 2))
    found = F.filter(F.arrays_zip(word.alias("part"), number.alias("cm")), lambda x: x["cm"].rlike(r"^[0-9]{1,3}(\.[0-9])?$"))
    full = lambda part: F.coalesce(*[F.when(part == short, F.lit(name)) for short, name in SHORT_FORMS.items()], part)
    notes = t.progress.where(text.isNotNull()).select("progress_id", "client_phone", "date_progress", found.alias("found"))
    notes = notes.withColumn("parts", F.transform("found", lambda x: full(F.lower(x["part"]))))
    each = notes.select("*", F.explode(F.array_distinct("parts")).alias("body_part"))
    cm = F.element_at("found", F.array_position("parts", F.col("body_part")).cast("int"))["cm"].cast("decimal(4,1)")
    dated = F.col("client_phone").isNotNull() & F.col("date_progress").isNotNull()
    # A row that can't be placed in a history is a history of its own.
    history = F.when(dated, F.concat_ws(":", "body_part", "client_phone")).otherwise(F.concat(F.lit("#"), F.col("progress_id").cast("string"), F.col("body_part")))
    each = each.select("progress_id", "body_part", "client_phone", "date_progress", cm.alias("cm"), history.alias("history"))
    seen = neighbor_values(each, "history", "date_progress", "progress_id", F.coalesce(F.to_date("date_progress"), F.lit("9999-12-31").cast("date")), ["cm"])
    return seen.select("progress_id", "body_part", "client_phone", "date_progress", "cm", (F.col("cm") - F.col("prev_cm")).cast("decimal(5,1)").alias("change_cm"))


# Reference SQL (DuckDB).
TRAINING_EFFECT_SQL = """
WITH w AS (SELECT progress_id, client_phone, date_progress AS measured_at, weight_client,
                  lag(date_progress) OVER o AS previous_at, lag(weight_client) OVER o AS before
           FROM progress WHERE client_phone IS NOT NULL AND date_progress IS NOT NULL AND weight_client BETWEEN 20 AND 400
           WINDOW o AS (PARTITION BY client_phone ORDER BY date_progress, progress_id)),
s AS (SELECT b.client_phone, st.start_at, s.duration FROM training_session s
      JOIN (SELECT DISTINCT * FROM schedule_client) b ON b.slot_id = s.slot_id
      JOIN schedule_trainer st ON st.schedule_id = s.schedule_id WHERE s.status = 'Completed')
SELECT w.progress_id, w.client_phone, w.previous_at, w.measured_at, (w.weight_client - w.before)::DECIMAL(6,2) AS weight_change,
       count(s.start_at) AS sessions, coalesce(sum(s.duration), 0)::DECIMAL(20,2) AS minutes
FROM w LEFT JOIN s ON s.client_phone = w.client_phone AND s.start_at > w.previous_at AND s.start_at <= w.measured_at
WHERE w.previous_at IS NOT NULL GROUP BY ALL
"""

BODY_MEASUREMENTS_SQL = r"""
WITH m AS (SELECT progress_id, client_phone, date_progress, measurements_client AS x,
                  unnest(regexp_extract_all(measurements_client, '\p{L}+[\s\p{Z}]*:?[\s\p{Z}]*[0-9]+(?:\.[0-9]+)?')) AS hit,
                  generate_subscripts(regexp_extract_all(measurements_client, '\p{L}+[\s\p{Z}]*:?[\s\p{Z}]*[0-9]+(?:\.[0-9]+)?'), 1) AS nth
           FROM progress),
p AS (SELECT *, CASE lower(regexp_extract(hit, '^\p{L}+')) WHEN 'w' THEN 'waist' WHEN 'h' THEN 'hips'
                ELSE lower(regexp_extract(hit, '^\p{L}+')) END AS body_part, regexp_extract(hit, '[0-9.]+$') AS cm FROM m),
f AS (SELECT progress_id, body_part, client_phone, date_progress, cm::DECIMAL(4,1) AS cm FROM p
      WHERE regexp_full_match(cm, '[0-9]{1,3}(\.[0-9])?') QUALIFY row_number() OVER (PARTITION BY progress_id, body_part ORDER BY nth) = 1)
SELECT *, CASE WHEN client_phone IS NOT NULL AND date_progress IS NOT NULL THEN
            (cm - lag(cm) OVER (PARTITION BY client_phone, body_part, date_progress IS NULL ORDER BY date_progress, progress_id))::DECIMAL(5,1) END AS change_cm
FROM f
"""
