"""Mixing sources to target weights by temperature, within a token budget.

A source with token share ``p`` gets a weight in proportion to ``p ** t``.
Below 1, the exponent ``t`` lifts small sources, which then repeat. Bisection
finds the smallest exponent at which the weights' entropy stays within
``target_entropy`` and no source is passed over more than ``max_passes`` times
as often as the one repeated least.

A source's budget is spent in passes. Each pass goes through the source's
documents in blocks in an order of its own; the last, partial pass ends where
the budget does: after whole blocks, then inside one block after the last
document that fits. Only block totals and one block a source are ever put in
order, so what decides over a document is one small row for its source, and
texts do not move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import materialize

MAX_PASSES = 1.5
BLOCKS = 4096
# Scripts without spaces between words: of Southeast Asia, and Chinese and Japanese.
_JOINED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
_IDEOGRAPHS = r"\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
# Up to 8 characters of a word, up to 4 of a joined script, or one ideograph or kana.
_TOKEN = rf"[^\s{_JOINED}{_IDEOGRAPHS}]{{1,8}}|[{_JOINED}]{{1,4}}|\S"
_STEPS = 60
_SHARPEST = 8.0


def tokens(text: Column) -> Column:
    """A document's size in tokens, about, and an end mark, so that none has size zero.

    Short words count once; long words and unspaced text count by their length.
    """
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0)).cast("long") + 1


def _total(values: Column, f) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + f(v))


def weights(sizes: DataFrame, target_entropy: float | None = None, max_passes: float = MAX_PASSES) -> DataFrame:
    """Weight of each source in ``sizes`` (source, tokens): adds ``exponent`` and ``weight``.

    The sources' sizes meet in one row, one number a source. ``target_entropy``
    is in nats; if the sources' own shares already have more, the exponent goes
    above 1, up to 8.
    """
    if max_passes < 1:
        raise ValueError("max_passes must be 1 or more")
    sizes = sizes.select("source", "tokens")
    shares = F.transform("all", lambda n: n / F.aggregate("all", F.lit(0.0), lambda a, b: a + b))
    gathered = sizes.agg(F.collect_list(F.col("tokens").cast("double")).alias("all")).select(shares.alias("p"))

    def within(t: Column) -> Column:
        raised = F.transform("p", lambda p: F.pow(p, t))
        whole = _total(raised, lambda w: w)
        # The entropy of w / W is log W - sum(w log w) / W.
        entropy = F.log(whole) - _total(raised, lambda w: w * F.log(w)) / whole
        passes = F.pow(F.array_max("p") / F.array_min("p"), 1 - t)
        return (passes <= max_passes) & (F.lit(True) if target_entropy is None else entropy <= target_entropy)

    def halve(ends: Column, _) -> Column:
        middle = (ends["low"] + ends["high"]) / 2
        fits = within(middle)
        return F.struct(
            F.when(fits, ends["low"]).otherwise(middle).alias("low"),
            F.when(fits, middle).otherwise(ends["high"]).alias("high"),
        )

    ends = F.struct(F.lit(0.0).alias("low"), F.lit(_SHARPEST).alias("high"))
    found = gathered.where(F.size("p") > 0).select(
        F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), ends, halve)["high"].alias("exponent"), "p"
    )
    scale = found.select("exponent", _total(F.transform("p", lambda p: F.pow(p, F.col("exponent"))), lambda w: w).alias("_z"))
    whole = sizes.agg(F.sum("tokens").alias("_all"))
    one = scale.join(whole, F.lit(True))  # two tables of one row
    return sizes.join(F.broadcast(one), F.lit(True)).select(
        "source", "tokens", "exponent", (F.pow(F.col("tokens") / F.col("_all"), F.col("exponent")) / F.col("_z")).alias("weight")
    )


def mix(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_passes: float = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) as mixed: one row for each use of a document.

    Adds ``mix_pass`` (from 0) and ``mix_place``: in order of ``mix_place``,
    from 0 to 1, every stretch holds the sources at about their weights.
    ``budget`` is the mixture's size as ``tokens`` counts it. Without one it is
    the least at which every document is used at least once, so none is lost.
    A null source is a source of its own. Rows with equal id and text fall on
    the same side of a cut. Columns of ``docs`` stay as they are, but those
    named ``mix_pass`` and ``mix_place`` are replaced.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = docs.select("source", tokens(F.col("text")).alias("tokens"), key.alias("key"))
    block = F.pmod(F.col("key"), F.lit(BLOCKS))
    # Parts of every source in every block: at most BLOCKS rows a source.
    blocks = materialize(
        sized.withColumn("block", block).groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mix_blocks"
    )
    sources = materialize(
        weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), target_entropy, max_passes), "mix_weights"
    )
    passes = F.col("weight") / F.col("tokens")
    least = F.lit(float(budget)) if budget is not None else 1 / F.min(passes).over(Window.partitionBy(F.lit(1)))
    # The tiny addition keeps whole passes whole in spite of rounding.
    planned = sources.withColumn("passes", passes * least + 1e-9).select(
        "source", "tokens", "passes", ((F.col("passes") % 1) * F.col("tokens")).cast("long").alias("rest")
    )
    planned = materialize(planned, "mix_plan")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spent = blocks.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    cut = materialize(
        spent.alias("b")
        .join(planned.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source")))
        .where("before <= rest and rest < before + b.tokens")
        .select("b.source", "block", (F.col("rest") - F.col("before")).alias("left")),
        "mix_cuts",
    )
    # Documents of the one block of each source in which its budget ends.
    inside = sized.withColumn("block", block).alias("d").join(
        cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.block") == F.col("c.block"))
    )
    running = Window.partitionBy("d.source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        inside.select("d.source", "key", "left", F.sum("tokens").over(running).alias("until"))
        .where("until <= left").groupBy("source").agg(F.max("key").alias("last_key"))
    )
    plan = materialize(
        planned.alias("p")
        .join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .select(F.col("p.source").alias("_source"), "passes", F.col("block").alias("_cut"), "last_key"),
        "mix_plan",
    )
    whole = F.floor("passes").cast("int")
    in_rest = (F.col("_block") < F.col("_cut")) | ((F.col("_block") == F.col("_cut")) & (F.col("_key") <= F.col("last_key")))
    uses = whole + F.coalesce(in_rest, F.lit(False)).cast("int")
    at = F.pmod(F.xxhash64("_block", "mix_pass"), F.lit(BLOCKS)) + F.pmod(F.xxhash64("_key", "mix_pass"), F.lit(1 << 20)) / (1 << 20)
    row = F.struct(*[F.col(c) for c in docs.columns if c not in ("mix_pass", "mix_place")])
    partial = F.when(F.col("mix_pass") < whole, F.lit(1.0)).otherwise(F.col("passes") - whole)
    return (
        docs.select(row.alias("row"), "source", key.alias("_key"), F.pmod(key, F.lit(BLOCKS)).alias("_block"))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_uses", uses)
        .where("_uses > 0")
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
        .withColumn("mix_place", (F.col("mix_pass") + at / BLOCKS * partial) / F.col("passes"))
        .select("row.*", "mix_pass", "mix_place")
    )
