"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative word
count of its queue, including the document, divided by the source's weight. Scheduling all queues by finish time keeps
the sources in proportion throughout the mix, and redistributes an exhausted source's share to the others.
When the budget runs out, the document in progress in each queue is truncated to the words scheduled so far.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macroloom.llm.ordering import with_running_totals
from macroloom.llm.scratch import keep
from macroloom.llm.words import count_words, first_words

MIX_COLUMNS = ("size", "source_size", "target", "taken", "positions")

# A target within this tolerance below an integer word count is rounded up to it.
ROUNDING_TOLERANCE = 1e-6


def round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through `pattern` over the sources in code point order, nulls last."""
    order = [F.col("source").asc_nulls_last()]
    ranked = with_running_totals(
        docs.select("source").distinct(), {"rank": F.lit(1)}, order
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("rank") - 1) % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and where each document appears in a mix of `budget_share` times the corpus word count.

    `weights` has the columns `source` and `weight`. The result has one row per document: `doc_id`, `source`, `size`
    (words), `source_size`, `target` (the source's share of the budget, at most `max_epochs` times its size), `taken`
    (words sampled, including repeats) and `positions` (the starting word offset of each copy in the mix). A source's
    last copy is truncated, so its total is within one word of its target. The same rows and seed give the same mix.

    Null is treated as a regular source. Duplicate weight rows are summed, and a source without a positive weight has
    target 0. Texts that are null or have no words are never sampled; one very long text may fill its source's target.
    Duplicate rows and null ids count as separate documents, and ties in finish time go to the source that sorts first.
    Other columns are ignored, and empty input returns an empty plan.
    """
    plan = _build_mix_plan(
        docs, ["doc_id", "source"], weights, budget_share, max_epochs, seed
    )
    return plan.select("carried.*", *MIX_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
    position: str = "mix_position",
) -> DataFrame:
    """Return the mix described by `plan_mix`: one row per sampled copy of a document, with all input columns.

    The `text` of a truncated copy ends at its last sampled word. The column named by `position` gives the order of
    the mix and overwrites any input column of that name.
    """
    plan = _build_mix_plan(docs, ["*"], weights, budget_share, max_epochs, seed)
    text = F.col("carried.text")
    words = F.col("words")
    row = F.col("carried").withField(
        "text", F.when(words < F.col("size"), first_words(text, words)).otherwise(text)
    )
    copies = plan.select("carried", "size", F.inline("copies"))
    return copies.select(
        row.withField(position, F.col("position")).alias("row")
    ).select("row.*")


def _build_mix_plan(
    docs: DataFrame,
    passthrough_cols: list[str],
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    # Materialized row ids distinguish duplicate rows. They only break ties between duplicates, so reruns match.
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(F.col("source").alias("name")).alias("queue"),
        count_words().alias("size"),
        F.xxhash64("doc_id", "text").alias("digest"),
        F.struct(*passthrough_cols).alias("carried"),
    )
    rows = keep("mix-rows", numbered)
    budget = budget_share * (rows.agg(F.sum("size")).first()[0] or 0)
    queues = keep(
        "mix-queues", _with_targets(_weighted_queues(rows, weights), budget, max_epochs)
    )
    rows = rows.join(queues, "queue")

    total_quota = queues.agg(F.sum("quota")).first()[0] or 0
    sampled = _schedule_documents(rows, max_epochs, seed).filter(
        F.col("mix_words") <= total_quota
    )
    copy = F.struct((F.col("mix_words") - F.col("words")).alias("position"), "words")
    usage = sampled.groupBy("row").agg(
        F.sort_array(F.collect_list(copy)).alias("copies"),
        F.sum("words").alias("taken"),
    )
    positions = F.coalesce("copies.position", F.array().cast("array<long>"))
    return rows.join(usage, "row", "left").withColumns(
        {"positions": positions, "taken": F.zeroifnull("taken")}
    )


def _weighted_queues(rows: DataFrame, weights: DataFrame) -> DataFrame:
    queue_weights = weights.groupBy(
        F.struct(F.col("source").alias("name")).alias("queue")
    ).agg(F.sum("weight").alias("weight"))
    queue_sizes = rows.groupBy("queue").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    return queue_sizes.join(queue_weights, "queue", "left").withColumn("weight", weight)


def _with_targets(queues: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each queue's target word count at the virtual time the budget runs out, treating documents as divisible.

    Assuming that the first k queues to finish are already exhausted gives a lower bound on that time. The maximum of
    these bounds is exact.
    """
    capacity = max_epochs * F.col("source_size")
    weight = F.col("weight")
    active = queues.filter(weight > 0)
    cumulative = with_running_totals(
        active, {"supplied": capacity, "weighed": weight}, [capacity / weight, "queue"]
    )
    total_weight = cumulative.agg(F.max("weighed")).first()[0] or 0.0
    lower_bound = (budget - (F.col("supplied") - capacity)) / (
        total_weight - F.col("weighed") + weight
    )
    end_time = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0
    target = F.least(capacity.cast("double"), weight * end_time)
    return queues.withColumns(
        {"target": target, "quota": F.floor(target + ROUNDING_TOLERANCE)}
    )


def _schedule_documents(rows: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one row per document and epoch, with its `words` and their running total over the mix, `mix_words`."""
    epochs = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    doc_epochs = (
        rows.filter((F.col("size") > 0) & (F.col("weight") > 0))
        .select("row", "queue", "size", "weight", "quota", "digest", epochs)
        .withColumn("digest", F.xxhash64(F.lit(seed), "epoch", "digest"))
    )
    queued = with_running_totals(
        doc_epochs,
        {"queue_words": F.col("size")},
        ["epoch", "digest", "row"],
        within=["queue"],
    )
    start = F.col("queue_words") - F.col("size")
    end = F.col("queue_words")
    quota = F.col("quota")
    end = F.when(start < quota, F.least(end, quota)).otherwise(end)
    schedule = queued.select(
        "row",
        "queue",
        (end - start).alias("words"),
        (end / F.col("weight")).alias("finish_time"),
    )
    return with_running_totals(
        schedule, {"mix_words": F.col("words")}, ["finish_time", "queue"]
    )
