"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of it come first; the rest is
sampled: every document draws an exponential key, scaled by its quality, and
documents enter by rising key until the budget is met. Keys fall into fixed
buckets whose sizes are summed per source, so only the bucket in which the
budget ends is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST_EPOCHS = 2
BUCKETS = 4096


def clean_share(text: Column) -> Column:
    """Quality weight of a text: its share of characters that are no digits or symbols, 0.1 at least."""
    kept = F.length(F.translate(text, "0123456789!#$%&*|<>{}[]=_~^", ""))
    return F.greatest(F.lit(0.1), F.coalesce(kept / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)))


def _targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most_epochs: float) -> DataFrame:
    """(source, source_size, target): shares by weight, none above ``most_epochs`` times its source."""
    in_order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    cycle = F.array(*[F.lit(w) for w in weights])
    sized = sizes.withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1))
    sized = sized.withColumn("cap", F.col("source_size") * F.lit(float(most_epochs)))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(total) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sized.withColumn("level", left / open_weight)
    # The first source that its share does not fill sets the level for all after it.
    level = level.withColumn("level", F.first(F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level")), True).over(
        fullest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most_epochs: int = MOST_EPOCHS,
                quality: Column | None = None, seed: int = 42) -> DataFrame:
    """``docs`` with ``mix``: (size, source_size, target, copies, words) of each row.

    ``size`` counts words and ``words`` those that the mix takes, repeats
    included: all of a document in each epoch, and of one document per source
    only the part that fills the target. ``copies`` rounds that to whole
    documents, from 0 up to ``most_epochs``. Sources in code point order, null
    last, get ``weights`` in turn and share ``total`` times all words. A null or
    empty text has size 0. The same rows always give the same mix; repeated
    rows are taken or left together. A column named ``mix`` is replaced.
    """
    text = F.col(f"`{text_col}`").cast("string")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), f"`{id_col}`"), 11) + 0.5) / float(1 << 53)
    fields = {"size": F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
              "place": 1 - F.exp(F.log(draw) / (quality if quality is not None else clean_share(text)))}
    rows = stored(docs.select(F.col(f"`{source_col}`").cast("string").alias("source"), F.xxhash64(text, f"`{id_col}`").alias("tie"),
                              *[x.alias(name) for name, x in fields.items()]), "mix_sizes")
    rows = rows.withColumn("bucket", F.floor(F.col("place") * BUCKETS))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    targets = _targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, total, most_epochs)
    targets = stored(targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)))
                     .withColumn("rest", F.floor(F.col("target") - F.col("epochs") * F.col("source_size"))), "mix_targets")
    rising = Window.partitionBy("source").orderBy("bucket")
    t = targets.select(F.col("source").alias("of"), "rest")
    last = (buckets.withColumn("before", F.sum("bucket_size").over(rising) - F.col("bucket_size"))
            .join(t, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("bucket_size") >= F.col("rest")))
            .select("of", F.col("bucket").alias("last_bucket"), (F.col("rest") - F.col("before")).alias("room")))
    in_last = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("last_bucket")))
    by_key = Window.partitionBy("of").orderBy("place", "tie")
    ends = (in_last.withColumn("upto", F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("upto") >= F.col("room"))
            .groupBy("of").agg(F.min(F.struct("place", "tie", (F.col("room") - F.col("upto") + F.col("size")).alias("part"))).alias("end")))
    plan = stored(last.withColumnRenamed("of", "source").join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
                  .select("source", "last_bucket", "end"), "mix_ends")
    row, goal = "mix_row", "mix_plan"
    while {row, goal} & set(docs.columns):
        row, goal = row + "_", goal + "_"
    plan = targets.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.struct("source", "source_size", "target", "epochs", "last_bucket", "end").alias(goal))
    plan = stored(plan, "mix_plan")  # of known size, so that texts need no shuffle while it is small

    out = docs.drop("mix").withColumn(row, F.struct(*[x.alias(name) for name, x in fields.items()],
                                                     F.xxhash64(text, f"`{id_col}`").alias("tie")))
    out = out.join(plan, F.col(f"`{source_col}`").cast("string").eqNullSafe(F.col(f"{goal}.source")), "left")
    of, to = (lambda name: F.col(f"{row}.{name}")), (lambda name: F.col(f"{goal}.{name}"))
    bucket, key = F.floor(of("place") * BUCKETS), F.struct(of("place").alias("place"), of("tie").alias("tie"))
    end = F.struct(to("end.place").alias("place"), to("end.tie").alias("tie"))
    part = (F.when((bucket < to("last_bucket")) | (bucket == to("last_bucket")) & (key < end), of("size"))
            .when(key == end, F.least(to("end.part"), of("size"))).otherwise(0))
    whole = (F.when((of("size") > 0) & (2 * part >= of("size")), 1).otherwise(0)).cast("long")
    return out.withColumn("mix", F.struct(
        of("size").alias("size"), to("source_size").alias("source_size"), to("target").alias("target"),
        (to("epochs") + whole).alias("copies"), (to("epochs") * of("size") + part).alias("words"))).drop(row, goal)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of weighted sources takes.

    Rich sources are repeated and poor ones sampled, so that training sees them in the wanted shares.
    """
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        F.col("mix.words").alias("taken"))
