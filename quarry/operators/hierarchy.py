"""Parent/child hierarchies given as an id and a parent id per row.

``reporting_chain`` resolves every chain with pointer doubling: each round
joins the table of jumps with itself, doubling how far every pointer reaches,
so a chain of length L needs about log2(L) rounds of distributed joins,
never a walk of one node at a time.  Each round is written to the shared
folder, which cuts the lineage and makes rounds restartable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir


def direct_reports(df: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """Per parent id named by rows other than itself: distinct reporting ids and
    whether the parent exists as an id (``manager_id, n_reports, manager_known``)."""
    reports = (
        df.where(F.col(parent).isNotNull() & (F.col(key) != F.col(parent)))
        .groupBy(parent)
        .agg(F.countDistinct(key).alias("n_reports"))
    )
    known = df.select(F.col(key).alias(parent)).distinct().withColumn("known", F.lit(True))
    return reports.join(known, parent, "left").select(
        parent, "n_reports", F.coalesce(F.col("known"), F.lit(False)).alias("manager_known")
    )


class _Rounds:
    """Materialises each round's table so plans and lineage stay one round deep."""

    def __init__(self, spark, name: str):
        self.spark = spark
        self.base = run_dir(spark, name)
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.base}/r{self.n}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def _double(state: DataFrame, rounds: _Rounds, stop_when_stuck: bool) -> tuple[DataFrame, int]:
    """Pointer doubling over ``state(id, to, dist, live)``.

    ``live`` marks rows whose target is not a terminal; only these are joined
    and written again.  Returns the final
    state and the number of rows still live: 0 when every chain reached a
    terminal; otherwise the live rows never will (they run into a cycle).
    """
    done, moving = state.where("not live"), state.where("live")
    live = moving.count()
    while live:
        t = done.unionByName(moving).select(F.col("id").alias("t_id"), F.col("to").alias("t_to"),
                                            F.col("dist").alias("t_dist"), F.col("live").alias("t_live"))
        step = rounds.keep(moving.join(t, moving["to"] == t["t_id"]).select(
            "id", F.col("t_to").alias("to"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_live").alias("live")))
        done, moving = done.unionByName(step.where("not live")), step.where("live")
        now = moving.count()
        if stop_when_stuck and now == live:
            break
        live = now
    return done.unionByName(moving), live


def reporting_chain(df: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """Per distinct id: the top of its chain (``top_id``) and the steps to it (``depth``).

    A chain follows ``parent`` while it is non-null, names an existing id and
    that id was not yet visited on the chain.  A row whose parent is null,
    unknown or itself is its own top at depth 0.  For a chain that runs into
    a cycle the last node before the first repeat is the top.
    """
    spark = df.sparkSession
    rounds = _Rounds(spark, "reporting-chain")
    nodes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(parent).alias("p"))
    ids = nodes.select(F.col(key).alias("_k"))
    edges = rounds.keep(
        nodes.join(ids, nodes["p"] == ids["_k"], "left").select(
            F.col(key).alias("id"),
            F.when(F.col("_k").isNotNull() & (F.col("_k") != F.col(key)), F.col("_k")).alias("nxt"),
        )
    )
    # Round 0: one step along each edge; a node without a next step is a terminal.
    init = edges.join(edges.select(F.col("id").alias("n_id"), F.col("nxt").alias("n_nxt")),
                      edges["nxt"] == F.col("n_id"), "left").select(
        "id",
        F.coalesce(F.col("nxt"), F.col("id")).alias("to"),
        F.when(F.col("nxt").isNotNull(), 1).otherwise(0).alias("dist"),
        (F.col("nxt").isNotNull() & F.col("n_nxt").isNotNull()).alias("live"),
    )
    state, stuck = _double(rounds.keep(init), rounds, stop_when_stuck=True)
    resolved = state.where(~F.col("live")).select(
        "id", F.col("to").alias("top_id"), F.col("dist").cast("int").alias("depth")
    )
    if not stuck:
        return resolved
    cyc = _cycle_bound(edges, state.where("live").select("id"), rounds)
    return resolved.unionByName(cyc)


def _cycle_bound(edges: DataFrame, members: DataFrame, rounds: _Rounds) -> DataFrame:
    """Tops and depths for nodes whose chains run into a cycle.

    From such a node the chain walks d steps to the cycle's entry e, then
    around the cycle's L nodes and stops at e's predecessor: depth d + L - 1.
    """
    sub = rounds.keep(edges.join(members, "id", "left_semi"))
    size = sub.count()
    k = max(1, size.bit_length())  # 2**k > size >= any tail length
    # Jump 2**k steps from every member: the landing node is on a cycle.
    jump = sub.select("id", F.col("nxt").alias("j"))
    lab = sub.select("id", F.least(F.col("id"), F.col("nxt")).alias("m"), F.col("nxt").alias("j"))
    for _ in range(k):
        t = jump.select(F.col("id").alias("t"), F.col("j").alias("tj"))
        jump = rounds.keep(jump.join(t, jump["j"] == t["t"]).select("id", F.col("tj").alias("j")))
    on_cycle = rounds.keep(jump.select(F.col("j").alias("id")).distinct())
    # Label each cycle by its smallest id (min over a window doubling to >= L nodes).
    lab = rounds.keep(lab.join(on_cycle, "id", "left_semi"))
    for _ in range(k):
        t = lab.select(F.col("id").alias("t"), F.col("m").alias("tm"), F.col("j").alias("tj"))
        lab = rounds.keep(lab.join(t, lab["j"] == t["t"]).select(
            "id", F.least("m", "tm").alias("m"), F.col("tj").alias("j")))
    length = lab.groupBy("m").agg(F.count(F.lit(1)).alias("L"))
    cycle = lab.select("id", "m").join(length, "m")
    # Predecessor on the cycle: the cycle node whose next step is e.
    pred = sub.join(on_cycle, "id", "left_semi").select(F.col("nxt").alias("e"), F.col("id").alias("pred"))
    # Tail nodes walk to their entry; cycle nodes are their own entry.
    marked = sub.join(on_cycle.withColumn("c", F.lit(True)), "id", "left")
    ent = marked.join(on_cycle.withColumn("nc", F.lit(True)).withColumnRenamed("id", "n_id"),
                      marked["nxt"] == F.col("n_id"), "left")
    init = ent.select(
        "id",
        F.when(F.col("c"), F.col("id")).otherwise(F.col("nxt")).alias("to"),
        F.when(F.col("c"), 0).otherwise(1).alias("dist"),
        (F.col("c").isNull() & F.col("nc").isNull()).alias("live"),
    )
    walked, _ = _double(rounds.keep(init), rounds, stop_when_stuck=False)
    return (
        walked.select("id", F.col("to").alias("e"), "dist")
        .join(cycle.withColumnRenamed("id", "e"), "e")
        .join(pred, "e")
        .select("id", F.col("pred").alias("top_id"), (F.col("dist") + F.col("L") - 1).cast("int").alias("depth"))
    )


def organisations(df: DataFrame, key: str = "id", parent: str = "manager_id") -> DataFrame:
    """Every pair of a manager and a person below them, direct or indirect: ``manager, member``.

    All parents that rows of one id name count, and a circle of reporting
    lines ends where it began.  Each round adds the people one step further down,
    so there are as many rounds as levels; the result has a row per person and
    manager above them.
    """
    rounds = _Rounds(df.sparkSession, "organisations")
    lines = rounds.keep(df.where(F.col(parent) != F.col(key))
                        .select(F.col(parent).alias("manager"), F.col(key).alias("member")).distinct())
    direct = lines.select(F.col("manager").alias("via"), F.col("member").alias("next"))
    found = newest = lines
    while True:
        further = newest.join(direct, newest["member"] == direct["via"]).select(
            "manager", F.col("next").alias("member")).where("manager <> member").distinct()
        newest = rounds.keep(further.join(found, ["manager", "member"], "left_anti"))
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)
