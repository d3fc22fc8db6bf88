"""Who may take an email: claims in request order, each email held by one person.

A claim is granted when nobody else holds the email at that moment, and a granted
claim frees the email its owner held before.  So an outcome depends only on earlier
requests.  ``settle_claims`` starts by granting every claim and then weighs all of them
at once against the outcomes of the last pass: the number of holders an email has at a
moment is a running sum of arrivals and departures.  Each pass settles at least the
earliest claims that were still wrong, and an assignment that a pass leaves unchanged is
the one that replaying the requests one by one gives.  The number of passes follows the
longest chain of people waiting for each other's emails, not the number of claims, and
an email that a large share of all requests name is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.ordering import last_before, sum_before
from tillpoint.session import ensure_checkpoint_dir

FOREVER = 2 ** 63 - 1


def settle_claims(held: DataFrame, steps: DataFrame) -> DataFrame:
    """(seq, granted) for every claim.

    ``held``: (key, email) as the requests begin.  ``steps``: (key, seq, email) with unique
    seq; a null email means that the person leaves and frees what they hold."""
    ensure_checkpoint_dir(steps.sparkSession)
    steps = steps.checkpoint()
    first, last = steps.agg(F.min("seq"), F.max("seq")).first()
    if first is None:
        return steps.select("seq", F.lit(True).alias("granted"))
    bounds = (first - 1, last)
    is_claim = F.col("email").isNotNull()
    settled = (held.select("key", F.lit(first - 1).cast("bigint").alias("seq"), "email")
               .unionByName(steps.where(~is_claim))
               .select("*", F.lit(True).alias("granted"), F.lit(False).alias("claim")).checkpoint())
    claims = steps.where(is_claim).select("*", F.lit(True).alias("granted"), F.lit(True).alias("claim"))
    while True:
        now = last_before(settled.unionByName(claims), "key", "seq",
                          {"_had": F.when(F.col("granted"), F.struct("email"))}, bounds=bounds)
        had = F.col("_had.email")
        moves = F.col("granted") & ~had.eqNullSafe(F.col("email"))
        arrival = F.struct(F.col("email").alias("at"), moves.cast("int").alias("change"), F.col("claim").alias("asks"))
        departure = F.struct(had.alias("at"), (-moves.cast("int")).alias("change"), F.lit(False).alias("asks"))
        timeline = now.select("key", "seq", "email", "granted", had.eqNullSafe(F.col("email")).alias("_own"),
                              F.explode(F.array(arrival, departure)).alias("_e")).select("*", "_e.*").drop("_e")
        timeline = timeline.where(F.col("at").isNotNull() & (F.col("asks") | (F.col("change") != 0)))
        weighed = sum_before(timeline, "at", "seq", F.col("change"), "_holders", bounds=bounds).where("asks")
        weighed = weighed.select("key", "seq", "email", F.col("granted").alias("_before"),
                                 (F.col("_holders") <= F.col("_own").cast("int")).alias("granted"),
                                 F.lit(True).alias("claim")).checkpoint()
        claims = weighed.drop("_before")
        if weighed.where("granted != _before").isEmpty():
            return claims.select("seq", "granted")


def holders_at(refused: DataFrame, start: DataFrame, moves: DataFrame) -> DataFrame:
    """``refused`` (seq, person_id, email) with ``holder_id`` and ``holder_seq``: who else held
    the email then.  Of several people the smallest id; a person created by one of the
    requests has no id yet and is named by the seq of that request.

    ``start``: (id, email) as the requests begin; ``moves``: the accepted steps (person_id,
    seq, email), with a null person_id for a created person and a null email for one who leaves."""
    wanted = refused.select("email").distinct()
    first = start.join(wanted, "email", "left_semi")
    left = (moves.where(F.col("person_id").isNotNull()).select(F.col("person_id").alias("id"), "seq",
                                                               F.col("email").alias("_to"))
            .join(first, "id").where(~F.col("_to").eqNullSafe(F.col("email")))
            .groupBy("id").agg(F.min("seq").alias("_left")))
    first = first.join(left, "id", "left").withColumn("_left", F.coalesce("_left", F.lit(FOREVER)))
    # Stored people may share an email.  The smallest id speaks for it until that person
    # leaves, then the next one that is still there.
    smaller = Window.partitionBy("email").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    turns = first.withColumn("_from", F.coalesce(F.max("_left").over(smaller), F.lit(-1))).where("_left > _from")
    marks = turns.select("email", F.col("_from").alias("seq"), F.struct(
        F.col("id").alias("holder_id"), F.lit(None).cast("bigint").alias("holder_seq")).alias("_mark"))
    taken = moves.join(wanted, "email", "left_semi").select("email", "seq", F.struct(
        F.col("person_id").alias("holder_id"),
        F.when(F.col("person_id").isNull(), F.col("seq")).alias("holder_seq")).alias("_mark"))
    timeline = marks.unionByName(taken).unionByName(refused, allowMissingColumns=True)
    found = last_before(timeline, "email", "seq", {"_holder": F.col("_mark")}).where(F.col("_mark").isNull())
    found = found.select("seq", "person_id", "email", "_holder.*")
    # A person refused an email they share themselves: name the next of the others.
    shared = found.where("holder_id = person_id").select("seq", "person_id", "email").join(first, "email").where(
        "id != person_id and _left > seq").groupBy("seq").agg(F.min("id").alias("_other"))
    return found.join(shared, "seq", "left").select(
        "seq", "person_id", "email", F.coalesce("_other", "holder_id").alias("holder_id"), "holder_seq")
