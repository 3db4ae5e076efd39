"""Seeded generation of stand-in business data, table by table.

Each generator takes the existing tables, a seed and where needed an `as_of`
date or time, and returns new rows in the table's declared columns.  Values
come from `functions.draws`, keyed by row identity, so the output does not
depend on partitioning.  New ids are dense above the table's current maximum.
Samples "without replacement" take the rows with the smallest seeded hash
(`take_smallest`), and samples of pairs draw from the pair-index space
(`permuted_indices`, `sample_matched_pairs`) instead of building every pair.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitledger import schema
from fitledger.functions.draws import draw, order_hash, pick
from fitledger.operators.dense import dense_index, permuted_indices, take_smallest
from fitledger.operators.numbered import nth_rows
from fitledger.operators.pairs import sample_matched_pairs, whole
from fitledger.sources.tables import Tables, conform

# Seed value lists: client names, genders and goals, slot locations, booking and session
# statuses, session types, post titles and channels, payment methods and statuses.
FIRST_NAMES = ("Amina", "Bo", "Chiara", "Dmitri", "Esther", "Farid", "Grace", "Hiro")
LAST_NAMES = ("Abbott", "Banerjee", "Costa", "Dubois", "Eriksen", "Fujita", "Garcia", "Horvat")
GENDERS = ["M", "F"]
GOALS = ("Run a marathon", "Better posture", "Recover from an injury", "More energy")
LOCATIONS = ["Gym A", "Gym B", "Outdoor Park", "Home Visit"]
BOOKING_STATUSES = ["Pending", "Confirmed", "Cancelled"]
SESSION_TYPES = ["Strength", "Cardio", "Yoga", "Pilates"]
SESSION_STATUSES = ["Planned", "Completed", "Cancelled"]
NEWS_TITLES = ["Training Tips", "Nutrition Advice", "Workout Plan", "Client Success", "New Program"]
NEWS_SOURCES = ["Website", "Instagram", "YouTube", "Newsletter"]
PAYMENT_METHODS = ["Card", "Cash", "Bank Transfer"]
PAYMENT_STATUSES = ["Completed", "Pending", "Failed"]


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def _indexed(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The distinct values of `key` and their number, for drawing some by number."""
    values = df.select(key).where(F.col(key).isNotNull()).distinct()
    return values, values.count()


def _draw_from(rows: DataFrame, key: str, count: int, seed: int, tag: str, by: F.Column,
               alias: str, target: DataFrame) -> DataFrame:
    """Attach to each `target` row a value of `key` drawn uniformly from `rows`."""
    if count == 0:
        return target.withColumn(alias, F.lit(None).cast(rows.schema[key].dataType))
    drawn = target.withColumn("__n", draw(seed, tag, by, 1, count))
    return nth_rows(rows.select(F.col(key).alias(alias)), [alias], drawn, "__n").drop("__n")


def _ts(as_of) -> F.Column:
    """`as_of` as a zone-free timestamp, built from text so no time zone can shift it."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def _seconds(c: F.Column) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), c.cast("decimal(18,6)"))


def _days(c: F.Column) -> F.Column:
    return F.make_dt_interval(c.cast("int"))


def _hours(c: F.Column) -> F.Column:
    return F.make_dt_interval(F.lit(0), c.cast("int"))


def gen_clients(t: Tables, n: int = 100, seed: int = 42, first_names: Sequence[str] = FIRST_NAMES,
                last_names: Sequence[str] = LAST_NAMES, goals: Sequence[str] = GOALS) -> DataFrame:
    """n clients with new '+47' + 8-digit phones, drawn trainers and countries.

    Phone digits are a bijection of the row number (multiplication by a prime
    modulo 90,000,000), so phones never repeat; candidates that collide with
    an existing phone are skipped, and at most as many can collide as there
    are existing phones of that shape, so that many spare candidates suffice.
    """
    spark = t.spark
    taken = t.client.select("phone").where(F.col("phone").rlike(r"^\+47[0-9]{8}$")).distinct()
    spare = taken.count()
    if n + spare > 90_000_000:
        raise ValueError(f"{n} new clients need more phones than are left of 90,000,000")
    digits = (F.lit(10_000_000) + F.pmod(F.col("id") * F.lit(48271) + F.lit(seed), F.lit(90_000_000)))
    cand = spark.range(0, n + spare).select("id", F.concat(F.lit("+47"), digits.cast("string")).alias("phone"))
    fresh = cand.join(taken, "phone", "left_anti")
    rows = take_smallest(fresh, ["id"], n)
    trainers, nt = _indexed(t.trainer, "trainer_id")
    countries, nc = _indexed(t.country, "country_name")
    rows = _draw_from(trainers, "trainer_id", nt, seed, "client.trainer", F.col("phone"), "trainer_id", rows)
    rows = _draw_from(countries, "country_name", nc, seed, "client.country", F.col("phone"),
                      "country_name", rows)
    p = F.col("phone")
    out = rows.select(
        "phone", "trainer_id", "country_name",
        pick(first_names, draw(seed, "client.first", p, 0, len(first_names) - 1)).alias("first_name_client"),
        pick(last_names, draw(seed, "client.last", p, 0, len(last_names) - 1)).alias("last_name_client"),
        draw(seed, "client.age", p, 18, 67).cast("smallint").alias("age"),
        pick(GENDERS, draw(seed, "client.gender", p, 0, 1)).alias("gender"),
        F.concat(F.lit("Notes "), draw(seed, "client.notes", p, 0, 99).cast("string")).alias("notes_client"),
        pick(goals, draw(seed, "client.goal", p, 0, len(goals) - 1)).alias("goal"),
    )
    return conform(out, "client")


def _sample_phones(t: Tables, n: int, seed: int, tag: str) -> DataFrame:
    phones = t.client.select("phone").where(F.col("phone").isNotNull()).distinct()
    return take_smallest(phones, [order_hash(seed, tag, F.col("phone")), F.col("phone")], n, name="k")


def gen_progress(t: Tables, n: int = 200, seed: int = 42, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """One measurement for each of up to n sampled distinct clients."""
    base = _max_id(t.progress, "progress_id")
    s = _sample_phones(t, n, seed, "progress.sample")
    p = F.col("phone")
    when = (_ts(as_of) - _days(draw(seed, "progress.days", p, 0, 364))
            + _seconds(draw(seed, "progress.secs", p, 0, 86_399)))
    out = s.select(
        (F.lit(base) + F.col("k")).alias("progress_id"), F.col("phone").alias("client_phone"),
        when.alias("date_progress"),
        (draw(seed, "progress.weight", p, 5000, 10000).cast("decimal(7,0)") / 100).cast("decimal(5,2)")
        .alias("weight_client"),
        F.concat(F.lit("Measurements: "), draw(seed, "progress.size", p, 10, 109).cast("string"),
                 F.lit(" cm")).alias("measurements_client"),
    )
    return conform(out, "progress")


def gen_schedule(t: Tables, days: int = 30, seed: int = 42,
                 as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """One available slot per future day g = 1..days, with a drawn trainer and location."""
    base = _max_id(t.schedule_trainer, "schedule_id")
    g = t.spark.range(1, days + 1).withColumnRenamed("id", "g")
    trainers, nt = _indexed(t.trainer, "trainer_id")
    g = _draw_from(trainers, "trainer_id", nt, seed, "schedule.trainer", F.col("g"), "trainer_id", g)
    start = _ts(as_of) + _days(F.col("g"))
    out = g.select(
        (F.lit(base) + F.col("g")).alias("schedule_id"), "trainer_id",
        F.date_add(F.lit(as_of.date() if isinstance(as_of, dt.datetime) else as_of),
                   F.col("g").cast("int")).alias("day"),
        (start + _hours(draw(seed, "schedule.start", F.col("g"), 0, 9))).alias("start_at"),
        (start + _hours(draw(seed, "schedule.finish", F.col("g"), 1, 10))).alias("finish_at"),
        pick(LOCATIONS, draw(seed, "schedule.location", F.col("g"), 0, 3)).alias("location"),
        F.lit(True).alias("is_available"),
    )
    return conform(out, "schedule_trainer")


def gen_slot_bookings(t: Tables, n: int = 80, seed: int = 42) -> DataFrame:
    """Up to n distinct available slots, each booked for one drawn client."""
    base = _max_id(t.schedule_client, "slot_id")
    slots = t.schedule_trainer.where(F.col("is_available")).select("schedule_id").distinct()
    chosen = take_smallest(slots, [order_hash(seed, "booking.slot", F.col("schedule_id")),
                                   F.col("schedule_id")], n, name="k")
    phones, nph = _indexed(t.client, "phone")
    chosen = _draw_from(phones, "phone", nph, seed, "booking.client", F.col("schedule_id"),
                        "client_phone", chosen)
    out = chosen.select(
        (F.lit(base) + F.col("k")).alias("slot_id"), "schedule_id", "client_phone",
        pick(BOOKING_STATUSES, draw(seed, "booking.status", F.col("schedule_id"), 0, 2)).alias("status"))
    return conform(out, "schedule_client")


def gen_pair_bookings(t: Tables, n: int = 50, seed: int = 42) -> DataFrame:
    """Up to n distinct (available slot, client) pairs, drawn from the pair-index space."""
    base = _max_id(t.schedule_client, "slot_id")
    slots, ns = _indexed(t.schedule_trainer.where(F.col("is_available")), "schedule_id")
    phones, nph = _indexed(t.client, "phone")
    if ns * nph == 0:
        return conform(t.schedule_client.limit(0), "schedule_client")
    picks = permuted_indices(t.spark, ns * nph, n, seed)
    pairs = picks.select("k", (whole(F.col("p"), nph) + 1).alias("__s"),
                         (F.pmod(F.col("p"), F.lit(nph)) + 1).alias("__c"))
    pairs = nth_rows(slots, ["schedule_id"], pairs, "__s")
    pairs = nth_rows(phones.withColumnRenamed("phone", "client_phone"), ["client_phone"], pairs, "__c")
    out = pairs.select(
        (F.lit(base) + F.col("k")).alias("slot_id"), "schedule_id", "client_phone",
        pick(BOOKING_STATUSES, draw(seed, "pair.status", [F.col("schedule_id"), F.col("client_phone")],
                                    0, 2)).alias("status"))
    return conform(out, "schedule_client")


def _package_values(seed: int, key: F.Column, as_of: dt.date, tag: str):
    return [
        draw(seed, tag + ".sessions", key, 5, 14).cast("int").alias("number_sessions"),
        (draw(seed, tag + ".price", key, 10000, 50000).cast("decimal(14,0)") / 100)
        .cast("decimal(12,2)").alias("price_package"),
        F.date_add(F.lit(as_of), draw(seed, tag + ".valid", key, 0, 364).cast("int")).alias("valid"),
    ]


def gen_packages(t: Tables, n: int = 50, seed: int = 42, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """One package for each of up to n sampled distinct clients."""
    base = _max_id(t.prepaid_package, "package_id")
    s = _sample_phones(t, n, seed, "package.sample")
    out = s.select((F.lit(base) + F.col("k")).alias("package_id"), F.col("phone").alias("client_phone"),
                   *_package_values(seed, F.col("phone"), as_of, "package"))
    return conform(out, "prepaid_package")


def backfill_packages(t: Tables, seed: int = 42, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """One new package for every booked client phone that owns none."""
    base = _max_id(t.prepaid_package, "package_id")
    owners = t.prepaid_package.select("client_phone")
    need = (t.schedule_client.select("client_phone").where(F.col("client_phone").isNotNull()).distinct()
            .join(owners, "client_phone", "left_anti"))
    idx = dense_index(need, ["client_phone"], "k")
    out = idx.select((F.lit(base) + F.col("k")).alias("package_id"), "client_phone",
                     *_package_values(seed, F.col("client_phone"), as_of, "backfill"))
    return conform(out, "prepaid_package")


def gen_sessions(t: Tables, n: int = 50, seed: int = 42) -> DataFrame:
    """Up to n sessions from distinct (booking, same client's package) pairs."""
    base = _max_id(t.training_session, "session_id")
    b = t.schedule_client.dropDuplicates(["slot_id"]).select("slot_id", "schedule_id", "client_phone")
    p = t.prepaid_package.select("package_id", "client_phone")
    pairs = sample_matched_pairs(b, p, "client_phone", n, seed, ["slot_id"], ["package_id"])
    key = [F.col("slot_id"), F.col("package_id")]
    out = pairs.select(
        (F.lit(base) + F.col("k")).alias("session_id"), "slot_id", "schedule_id", "package_id",
        draw(seed, "session.duration", key, 30, 119).cast("decimal(7,2)").alias("duration"),
        pick(SESSION_TYPES, draw(seed, "session.type", key, 0, 3)).alias("type_session"),
        pick(SESSION_STATUSES, draw(seed, "session.status", key, 0, 2)).alias("status"))
    return conform(out, "training_session")


def gen_news(t: Tables, n: int = 20, seed: int = 42, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Up to n posts drawn from trainer x title x source x day offset (1 or 2).

    The second of the day is drawn per (trainer, title, offset) and spread by
    source, so two drawn posts never share (trainer, title, date); drawn posts
    that would repeat an existing post's triple are dropped.
    """
    base = _max_id(t.news, "news_id")
    trainers, nt = _indexed(t.trainer, "trainer_id")
    combos = len(NEWS_TITLES) * len(NEWS_SOURCES) * 2
    if nt == 0:
        return conform(t.news.limit(0), "news")
    picks = permuted_indices(t.spark, nt * combos, n, seed)
    c = F.pmod(F.col("p"), F.lit(combos))
    rows = picks.select(
        "k", (F.floor(F.col("p") / combos) + 1).alias("__n"),
        F.floor(c / (len(NEWS_SOURCES) * 2)).alias("__title"),
        F.floor(F.pmod(c, F.lit(len(NEWS_SOURCES) * 2)) / 2).alias("__source"),
        (F.pmod(c, F.lit(2)) + 1).alias("__offset"))
    rows = nth_rows(trainers, ["trainer_id"], rows, "__n")
    title = pick(NEWS_TITLES, F.col("__title"))
    sec = draw(seed, "news.second", [F.col("trainer_id"), F.col("__title"), F.col("__offset")], 0, 21_599)
    date_news = (_ts(as_of) - _days(F.col("__offset"))
                 + _seconds(sec * len(NEWS_SOURCES) + F.col("__source")))
    out = rows.select(
        "k", "trainer_id", title.alias("title"),
        F.concat(F.lit("News about "), title, F.lit(" - "),
                 draw(seed, "news.detail", [F.col("trainer_id"), F.col("__title"), F.col("__source"),
                                            F.col("__offset")], 0, 99).cast("string"),
                 F.lit(" details")).alias("text_news"),
        date_news.alias("date_news"), pick(NEWS_SOURCES, F.col("__source")).alias("source"))
    existing = t.news.select("trainer_id", "title", "date_news")
    kept = out.join(existing, ["trainer_id", "title", "date_news"], "left_anti")
    kept = dense_index(kept, ["k"], "__id")
    return conform(kept.withColumn("news_id", F.lit(base) + F.col("__id")), "news")


def gen_reviews(t: Tables, n: int = 20, seed: int = 42,
                as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """One review for each of up to n random clients not yet reviewed; ratings cycle 1..5 by draw number."""
    phones = (t.client.select("phone").where(F.col("phone").isNotNull()).distinct()
              .join(t.review.select(F.col("client_phone").alias("phone")), "phone", "left_anti"))
    s = take_smallest(phones, [order_hash(seed, "review.sample", F.col("phone")), F.col("phone")], n, name="k")
    p = F.col("phone")
    out = s.select(
        F.col("phone").alias("client_phone"),
        (F.pmod(F.col("k") - 1, F.lit(5)) + 1).cast("decimal(4,2)").alias("rating"),
        F.concat(F.lit("Great experience! Review #"), F.col("k").cast("string")).alias("text_review"),
        F.concat(F.lit("review_photo_"), draw(seed, "review.photo", p, 0, 999).cast("string"),
                 F.lit(".jpg")).alias("photo_review"),
        (_ts(as_of) - _days(draw(seed, "review.days", p, 0, 364))).alias("created_at"))
    return conform(out, "review")


def gen_payments(t: Tables, n: int = 50, seed: int = 42,
                 as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Up to n distinct (client, own package, discount) triples with a date, method and status.

    Candidates are packages whose owner is a client, times discounts: pair
    index p names package p div D and discount p mod D, so the product is
    never built.
    """
    base = _max_id(t.payment, "payment_id")
    clients_ = t.client.select(F.col("phone").alias("client_phone")).distinct()
    pk = t.prepaid_package.select("package_id", "client_phone").join(clients_, "client_phone")
    packages, npk = _indexed(pk, "package_id")
    discounts, nd = _indexed(t.discount, "discount_id")
    if npk * nd == 0:
        return conform(t.payment.limit(0), "payment")
    picks = permuted_indices(t.spark, npk * nd, n, seed)
    rows = picks.select("k", (whole(F.col("p"), nd) + 1).alias("__p"),
                        (F.pmod(F.col("p"), F.lit(nd)) + 1).alias("__d"))
    rows = nth_rows(discounts, ["discount_id"], nth_rows(packages, ["package_id"], rows, "__p"), "__d").join(pk, "package_id")
    key = [F.col("package_id"), F.col("discount_id")]
    out = rows.select(
        (F.lit(base) + F.col("k")).alias("payment_id"), "client_phone", "package_id", "discount_id",
        (_ts(as_of) - _days(draw(seed, "payment.days", key, 0, 199))).alias("date_payment"),
        pick(PAYMENT_METHODS, draw(seed, "payment.method", key, 0, 2)).alias("method"),
        pick(PAYMENT_STATUSES, draw(seed, "payment.status", key, 0, 2)).alias("status"))
    return conform(out, "payment")


def sample_rows(t: Tables, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, distinct bookings) distinct bookings, each equally likely, seeded."""
    b = t.schedule_client.dropDuplicates(["slot_id"])
    return take_smallest(b, [order_hash(seed, "sample.booking", F.col("slot_id")), F.col("slot_id")], n)


SEED_SIZES = {"clients": 100, "progress": 200, "days": 30, "slot_bookings": 80,
              "pair_bookings": 50, "packages": 50, "sessions": 50, "news": 20, "reviews": 20,
              "payments": 50}


def load_seed_dataset(t: Tables, store, seed: int = 42,
                      as_of: dt.datetime = dt.datetime(2025, 1, 1),
                      sizes: dict[str, int] | None = None) -> DataFrame:
    """Generate every table in dependency order, write each, validate, and count rows.

    country, trainer and discount come from `t`.  Each generated table is
    written as a snapshot and read back before the next generator runs, which
    keeps lineage short and lets later generators see earlier rows.  The
    finished dataset must have no key, required-column or reference
    violation among generated tables; otherwise the job fails.
    """
    from fitledger.plans import quality

    sz = {**SEED_SIZES, **(sizes or {})}
    day = as_of.date()
    spark = t.spark
    cur = Tables.of(spark, {name: t[name] if name in ("country", "trainer", "discount")
                            else spark.createDataFrame([], schema.struct_type(name))
                            for name in schema.TABLE_ORDER})

    def keep(name: str, df: DataFrame) -> None:
        nonlocal cur
        path = store.write(df, name)
        cur = cur.replace(**{name: conform(spark.read.parquet(path), name)})

    for name in ("country", "trainer", "discount"):
        keep(name, cur[name])
    keep("client", gen_clients(cur, sz["clients"], seed))
    keep("progress", gen_progress(cur, sz["progress"], seed, day))
    keep("schedule_trainer", gen_schedule(cur, sz["days"], seed, as_of))
    keep("schedule_client", gen_slot_bookings(cur, sz["slot_bookings"], seed))
    keep("schedule_client", cur.schedule_client.unionByName(gen_pair_bookings(cur, sz["pair_bookings"], seed)))
    keep("prepaid_package", gen_packages(cur, sz["packages"], seed, day))
    keep("prepaid_package", cur.prepaid_package.unionByName(backfill_packages(cur, seed, day)))
    keep("training_session", gen_sessions(cur, sz["sessions"], seed))
    keep("news", gen_news(cur, sz["news"], seed, day))
    keep("review", gen_reviews(cur, sz["reviews"], seed, as_of))
    keep("payment", gen_payments(cur, sz["payments"], seed, as_of))

    generated = {"client", "progress", "schedule_trainer", "schedule_client", "prepaid_package",
                 "training_session", "news", "review", "payment"}
    bad = (quality.integrity_report(cur)
           .where((F.col("n_violations") > 0) & F.col("table_name").isin(*generated)).collect())
    if bad:
        raise ValueError(f"generated data breaks declared rules: {[tuple(r) for r in bad]}")
    counts = [cur[name].groupBy().agg(F.lit(name).alias("table_name"),
                                      F.count(F.lit(1)).alias("row_count"))
              for name in schema.TABLE_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
