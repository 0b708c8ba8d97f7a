"""Follow-event analytics.

A row ``(user_id, follower_id, followed_at, loaded_at)`` says that account
``follower_id`` follows account ``user_id``. Rows with a NULL follower_id are
unusable. Raw rows include exact copies, redeliveries (same edge and
followed_at, later loaded_at) and self-follows; each operator states which of
them it counts.

Skew: one account can be the follower in a large share of all rows and a few
accounts draw most followers. Every aggregation here is decomposable, so Spark
combines rows map-side before the shuffle and a hot key costs one partial row
per task; distinct counts first shuffle on the (user, follower) pair, which
is never hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.sampling import keep_key
from loom.functions.timing import MICROS_PER_DAY, MICROS_PER_SECOND, is_late, micros_between, utc_day
from loom.operators.products import combine_products


def usable_rows(follows: DataFrame) -> DataFrame:
    """Rows with a follower; copies, redeliveries and self-follows stay."""
    return follows.filter(F.col("follower_id").isNotNull())


def follow_counts(follows: DataFrame) -> DataFrame:
    """``follower_id, degree``: number of usable rows per follower."""
    return (usable_rows(follows).groupBy("follower_id")
            .agg(F.count(F.lit(1)).alias("degree")))


def degree_histogram(counts: DataFrame, degree_col: str = "degree",
                     out_degree: str = "degree", out_count: str = "n_users") -> DataFrame:
    """For each degree value, how many rows of ``counts`` carry it."""
    return (counts.groupBy(F.col(degree_col).alias(out_degree))
            .agg(F.count(F.lit(1)).alias(out_count)))


def degree_distribution(follows: DataFrame) -> DataFrame:
    """``degree, n_users``: how many followers have exactly d usable rows."""
    return degree_histogram(follow_counts(follows))


def distinct_edges(follows: DataFrame) -> DataFrame:
    """``user_id, follower_id``: distinct follow edges, self-follows dropped."""
    return (usable_rows(follows)
            .filter(F.col("user_id") != F.col("follower_id"))
            .select("user_id", "follower_id").distinct())


def followers_per_user(follows: DataFrame) -> DataFrame:
    """``user_id, n_followers``: distinct followers other than the user itself."""
    return (distinct_edges(follows).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_followers")))


def in_degree_distribution(follows: DataFrame) -> DataFrame:
    """``n_followers, n_users``: how many accounts have exactly f distinct followers."""
    return degree_histogram(followers_per_user(follows), "n_followers",
                            "n_followers", "n_users")


def clean_degree_distribution(follows: DataFrame) -> DataFrame:
    """``degree, n_users`` over distinct edges: repeats and self-follows removed."""
    counts = (distinct_edges(follows).groupBy("follower_id")
              .agg(F.count(F.lit(1)).alias("degree")))
    return degree_histogram(counts)


def top_followed(follows: DataFrame, n: int = 100) -> DataFrame:
    """``rank, user_id, n_followers`` for the n accounts with most distinct followers.

    Ties go to the smaller id. The top n is taken per partition first and
    merged, so no task sorts all accounts.
    """
    top = (followers_per_user(follows)
           .orderBy(F.col("n_followers").desc(), F.col("user_id").asc())
           .limit(n))
    order = Window.orderBy(F.col("n_followers").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "user_id", "n_followers")


def mutual_follows(follows: DataFrame) -> DataFrame:
    """``user_a, user_b`` (a < b) for pairs that follow each other.

    Each edge is keyed by its unordered pair and marked with its direction, so
    one aggregation on the pair finds pairs seen in both directions; no self
    join is needed.
    """
    rows = usable_rows(follows).filter(F.col("user_id") != F.col("follower_id"))
    pairs = rows.select(
        F.least("user_id", "follower_id").alias("user_a"),
        F.greatest("user_id", "follower_id").alias("user_b"),
        (F.col("follower_id") < F.col("user_id")).alias("forward"))
    return (pairs.groupBy("user_a", "user_b")
            .agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
            .filter(F.col("lo") != F.col("hi"))
            .select("user_a", "user_b"))


def two_hop_follows(follows: DataFrame) -> DataFrame:
    """``follower_id, n_two_hop``: distinct accounts c != a with a -> b -> c."""
    return two_hop_reach(distinct_edges(follows))


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """``follower_id, n_two_hop`` from distinct edges ``user_id, follower_id``.

    The edge table is read several times; pass a materialised one (a stage table) so
    the follows are de-duplicated and shuffled once. The accounts that a follower
    reaches are made, de-duplicated and counted in one task.
    """
    first = edges.select(F.col("follower_id").alias("a"), F.col("user_id").alias("b"))
    second = edges.select(F.col("follower_id").alias("b"), F.col("user_id").alias("c"))
    return combine_products(first, second, "b", "a", lambda reached, a: (
        reached.where("a <> c").select(*a, "c").distinct().groupBy(*a).agg(F.count(F.lit(1)).alias("n_two_hop"))
        .select(F.col("a").alias("follower_id"), "n_two_hop")))


def recommendations(edges: DataFrame, n: int = 10) -> DataFrame:
    """``follower_id, rank, user_id, n_common``: up to ``n`` accounts to follow next.

    A candidate is followed by ``n_common`` of the accounts that the follower
    follows, and not yet by the follower. Ties go to the smaller id. ``edges`` are
    distinct and read several times; pass a materialised table. The follower's
    own edges join the count as marks. All candidates of a follower are made, counted
    and ranked in one task.
    """
    first = edges.select(F.col("follower_id").alias("a"), F.col("user_id").alias("b"))
    second = edges.select(F.col("follower_id").alias("b"), F.col("user_id").alias("c"))

    def best(reached: DataFrame, a: list[str]) -> DataFrame:
        candidates = (reached.where("a <> c").groupBy(*a, "c")
                      .agg(F.count("common").alias("n_common"), F.count(F.lit(1)).alias("n_rows"))
                      .where("n_common = n_rows"))
        order = Window.partitionBy(*a).orderBy(F.desc("n_common"), "c")
        return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
                .select(F.col("a").alias("follower_id"), "rank", F.col("c").alias("user_id"), "n_common"))
    return combine_products(first.withColumn("common", F.lit(1)), second, "b", "a", best,
                            known=first.withColumnRenamed("b", "c"))


def joining_days(follows: DataFrame) -> DataFrame:
    """``user_id, follower_id, day``: the UTC day of each edge's first event.

    Self-follows and rows without a follower or an event time are left out.
    """
    dated = usable_rows(follows).where("followed_at is not null and user_id <> follower_id")
    return (dated.groupBy("user_id", "follower_id").agg(F.min("followed_at").alias("first"))
            .select("user_id", "follower_id", utc_day(F.col("first")).alias("day")))


def edge_summary(follows: DataFrame) -> DataFrame:
    """``user_id, follower_id, first_followed_at, n_rows`` per distinct edge,
    self-follows included; the merge unit of the distinct-edge table."""
    return (usable_rows(follows).groupBy("user_id", "follower_id")
            .agg(F.min("followed_at").alias("first_followed_at"),
                 F.count(F.lit(1)).alias("n_rows")))


def late_rows_by_day(follows: DataFrame, limit_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``day, n_late, max_delay_seconds`` for rows loaded more than the limit
    after their event, grouped by the UTC day of the event."""
    late = follows.filter(is_late(F.col("followed_at"), F.col("loaded_at"), limit_micros))
    return (late.groupBy(utc_day(F.col("followed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_late"),
                 F.max(micros_between(F.col("followed_at"), F.col("loaded_at"))).alias("_delay"))
            .select("day", "n_late",
                    F.floor(F.col("_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint")
                    .alias("max_delay_seconds")))


def quality_report(follows: DataFrame, limit_micros: int = MICROS_PER_DAY) -> DataFrame:
    """One row of counts: all rows, NULL follower, NULL event time, self-follows,
    extra exact copies, redeliveries and late rows.

    Exact copies are counted by grouping on all four columns, redeliveries by
    regrouping those groups on (user, follower, event time); both groupings
    combine map-side, and the final row is a global sum.
    """
    copies = (follows.groupBy("user_id", "follower_id", "followed_at", "loaded_at")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(is_late(F.col("followed_at"), F.col("loaded_at"), limit_micros)
                         .cast("long")).alias("n_late")))
    events = (copies.groupBy("user_id", "follower_id", "followed_at")
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
                   F.sum("n_late").alias("n_late")))
    known = F.col("follower_id").isNotNull() & F.col("followed_at").isNotNull()
    zero = F.lit(0).cast("bigint")
    return events.agg(
        F.coalesce(F.sum("n"), zero).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("follower_id").isNull(), F.col("n"))), zero).alias("null_follower"),
        F.coalesce(F.sum(F.when(F.col("followed_at").isNull(), F.col("n"))), zero).alias("null_followed_at"),
        F.coalesce(F.sum(F.when(F.col("user_id") == F.col("follower_id"), F.col("n"))), zero).alias("self_loops"),
        F.coalesce(F.sum(F.col("n") - F.col("n_distinct")), zero).alias("extra_copies"),
        F.coalesce(F.sum(F.when(known, F.col("n") - 1)), zero).alias("redelivered"),
        F.coalesce(F.sum("n_late"), zero).alias("late"))


def approx_distinct_accounts(follows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``n_followers, n_users``: HyperLogLog++ estimates of distinct followers
    (NULL excluded) and distinct followed accounts, in one pass."""
    return follows.agg(
        F.approx_count_distinct("follower_id", rsd).cast("bigint").alias("n_followers"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users"))


def follow_count_quantiles(follows: DataFrame,
                           quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                           accuracy: int = 10_000) -> DataFrame:
    """``quantile, degree``: approximate percentiles of rows per follower.

    ``percentile_approx`` returns observed values with rank error at most
    n / accuracy.
    """
    qs = [float(q) for q in quantiles]
    summary = follow_counts(follows).agg(
        F.percentile_approx("degree", qs, accuracy).alias("values"))
    return summary.select(F.posexplode("values").alias("pos", "degree")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("pos") + 1).alias("quantile"),
        F.col("degree").cast("bigint").alias("degree"))


def top_followed_by_rows(follows: DataFrame, n: int = 100) -> DataFrame:
    """``user_id, n_rows_est``: the n accounts with most usable rows.

    Counts are exact (a partial-aggregated count per account), which meets
    any error bound; ties go to the smaller id.
    """
    counts = (usable_rows(follows).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n_rows_est")))
    return counts.orderBy(F.col("n_rows_est").desc(), F.col("user_id").asc()).limit(n)


def sampled_degree_distribution(follows: DataFrame, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """``degree, n_users_est`` from a Bernoulli sample of followers.

    A follower is kept when a seeded hash of its id falls below ``fraction``;
    a kept follower keeps all its rows, so its degree is exact. The filter runs
    before the shuffle, so only the sample is aggregated.
    """
    kept = usable_rows(follows).filter(keep_key(F.col("follower_id"), fraction, seed))
    hist = degree_distribution(kept)
    return hist.select("degree", F.round(F.col("n_users") / F.lit(float(fraction)))
                       .cast("bigint").alias("n_users_est"))
