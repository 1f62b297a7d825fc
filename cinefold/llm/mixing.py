"""Mix sources to target weights by temperature, and realise the weights as repeated passes over blocks.

Source weights are the token shares raised to an exponent and normalised: 1 keeps
the corpus as it is, 0 weighs all sources alike. The exponent is bisected to the
flattest mix that meets a repetition limit, or to a target entropy. The mix is
scaled so that every document is used at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinefold.llm.staging import new_name, read_table, staged

BLOCKS = 64
PROBES = 16
HIGHEST_EXPONENT = 16.0


def token_count(text: str = "text") -> Column:
    """Words between ASCII white space; null is empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def bisect(shares: DataFrame, measure: Callable[[float], Column], target: float, highest: float = 1.0, steps: int = 6) -> float:
    """The smallest exponent up to ``highest`` at which ``measure``, which falls with the exponent, is no more than ``target``.

    Each step evaluates ``PROBES`` exponents in one pass over the sources. Raises
    ValueError if no exponent meets the target; without sources any does.
    """
    low, high = 0.0, highest
    for _ in range(steps):
        probes = [low + (high - low) * i / PROBES for i in range(PROBES + 1)]
        values = shares.agg(*(measure(a).alias(str(i)) for i, a in enumerate(probes))).first()
        if high == highest and values[-1] is not None and values[-1] > target + 1e-9:
            raise ValueError(f"the mix reaches {values[-1]:.4f} at exponent {highest:g}, not {target:g}")
        met = next((i for i, v in enumerate(values) if v is not None and v <= target), PROBES)
        if met == 0:
            return low
        low, high = probes[met - 1], probes[met]
    return high


def repetition(a: float) -> Column:
    """How often the most repeated source is read when each is read at least once."""
    return F.max(F.pow("share", F.lit(a - 1))) / F.min(F.pow("share", F.lit(a - 1)))


def entropy(a: float) -> Column:
    """Entropy in nats of the weights for exponent ``a``."""
    raised = F.pow("share", F.lit(a))
    return F.log(F.sum(raised)) - a * F.sum(raised * F.log("share")) / F.sum(raised)


def plan_passes(
    docs: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None, budget: float | None = None, seed: int = 17
) -> DataFrame:
    """How often each block of each source is read: source, block, passes, weight and exponent.

    ``docs`` has source, block and tokens. ``budget`` is the number of tokens of the
    mix; by default the least at which every source is read once in full. Each full
    pass takes all blocks of a source; the last one takes blocks in a seeded random
    order while the source's budget lasts, so weights are met to within a block.

    A ``target_entropy`` below that of the corpus favours large sources even more than
    the corpus does. It needs a ``budget``, as small sources are then not read in full.
    """
    blocks = staged(docs.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    shares = staged(sources.where("source_tokens > 0").withColumn("share", F.col("source_tokens") / total), "mix-shares")
    if target_entropy is None:
        exponent = bisect(shares, repetition, max_repeats)
    else:
        exponent = bisect(shares, entropy, target_entropy, HIGHEST_EXPONENT if budget else 1.0)
    raised = F.pow("share", F.lit(exponent))
    scale, once = shares.agg(F.sum(raised), F.max(F.col("share") / raised)).first()
    if budget is None and total:
        budget = once * scale * total
    weights = shares.withColumn("weight", raised / F.lit(scale)).withColumn("wanted", F.col("weight") * F.lit(budget).cast("double"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")  # at most BLOCKS rows each
    used = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    full = F.floor(F.col("wanted") / F.col("source_tokens") + 1e-9)
    return (
        blocks.join(weights, blocks["source"].eqNullSafe(weights["source"]), "left")
        .select(blocks["source"], "block", "tokens", "source_tokens", "weight", "wanted")
        .withColumn("passes", full + (used <= F.col("wanted") - full * F.col("source_tokens") + 1e-6).cast("int"))
        .select("source", "block", F.coalesce("passes", F.lit(1)).cast("int").alias("passes"), F.coalesce("weight", F.lit(0.0)).alias("weight"))
    )


def mix(docs: DataFrame, seed: int = 17, **limits: float) -> DataFrame:
    """``docs`` repeated to the planned weights, with the columns pass, block, position and weight after its own.

    Sorting by (pass, position) gives the training order: within a pass the blocks
    of all sources are permuted, and the documents within each block. Rows without a
    source are a source of their own, texts without words are read once per pass of
    their block. If ``docs`` has a column of one of these names, the new one ends in an
    underscore. ``limits`` are those of :func:`plan_passes`.
    """
    place, passes, weight, number = (new_name(docs.columns, f"mix_{name}") for name in ("place", "passes", "weight", "pass"))
    placed = docs.withColumn(place, F.struct(
        F.coalesce("source", F.lit("")).alias("source"), F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block")
    ))
    tokens = placed.select(f"{place}.source", f"{place}.block", token_count().alias("tokens"))
    plan = plan_passes(tokens, seed=seed, **limits)
    plan = staged(plan.select(F.struct("source", "block").alias(place), F.col("passes").alias(passes), F.col("weight").alias(weight)), "mix-plan")
    read = placed.join(plan, place).where(F.col(passes) > 0).withColumn(number, F.explode(F.sequence(F.lit(1), F.col(passes))))
    position = F.struct(
        F.xxhash64(F.lit(seed), number, place).alias("block_order"), F.xxhash64(F.lit(seed), number, "doc_id").alias("document_order")
    )
    added = {"pass": F.col(number), "block": F.col(f"{place}.block"), "position": position, "weight": F.col(weight)}
    return read.select(*docs.columns, *(value.alias(new_name(docs.columns, name)) for name, value in added.items()))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each time a document is read in a mix where no source is read more than twice as often as another."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "source", "weight", "pass", "block", "position.block_order", "position.document_order")
