"""Mix sources to weights between their natural shares and an even split.

A source with share p of all words gets a weight in proportion to p**t. The exponent
t lies between 1 (natural shares) and 0 (an even split). The largest source is used
exactly once, so no document is lost, and a source that would be used more than
``max_epochs`` times is held at that, without holding back the others. The smallest t
is taken at which the weights' entropy isn't over ``max_entropy`` (a share of its
maximum).

A source that needs e epochs has every document floor(e) times. For the rest its
documents, shuffled by a hash of ``doc_id``, are taken until the budget is met.
That order is cut into blocks; word counts of whole blocks show in which block the
budget ends, and only the documents of that block are ever sorted.

Words are counted at white space. A null source counts as the empty name, a null
text has no words, and rows that share a ``doc_id`` are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsplit.llm.rows import new_folder, set_aside, written

MAX_EPOCHS = 4.0
MAX_ENTROPY = 0.98
#: Blocks of documents in one source, as a power of two.
BLOCK_BITS = 12
_STEPS, _ROUNDS = 16, 5


def _epochs(exponent: Column, max_epochs: float) -> Column:
    """How often a source is used, from its words relative to the largest source's."""
    return F.least(F.lit(float(max_epochs)), F.pow("relative", exponent - 1))


def find_exponent(shares: DataFrame, max_epochs: float, max_entropy: float) -> float:
    """The smallest exponent that keeps the entropy's limit, from ``relative``; 16 are tried at a time."""
    n_sources = shares.count()
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS if n_sources > 1 else 0):
        tried = [low + (high - low) * step / _STEPS for step in range(_STEPS + 1)]
        tests = shares.withColumn("t", F.explode(F.array(*map(F.lit, tried))))
        tests = tests.withColumn("used", F.col("relative") * _epochs(F.col("t"), max_epochs)).groupBy("t")
        tests = tests.agg(F.sum("used").alias("z"), F.sum(F.col("used") * F.log("used")).alias("s"))
        entropy = (F.log("z") - F.col("s") / F.col("z")) / F.log(F.lit(float(n_sources)))
        fits = tests.where(entropy <= max_entropy + 1e-9).agg(F.min("t")).first()[0]
        high = 1.0 if fits is None else fits
        low = max((t for t in tried if t < high), default=high)
    return high


def source_weights(words: DataFrame, max_epochs: float = MAX_EPOCHS, max_entropy: float = MAX_ENTROPY) -> DataFrame:
    """``source, weight, epochs, budget`` from rows of ``source, words``; ``budget`` is the words beyond whole epochs."""
    sums = words.groupBy("source").agg(F.sum("words").alias("words"))
    largest = F.lit(float(sums.agg(F.max("words")).first()[0] or 1))
    shares = sums.where("words > 0").select("source", "words", (F.col("words") / largest).alias("relative"))
    # Rounding must not take a word from the source that is used exactly once.
    epochs = F.greatest(F.lit(1.0), F.round(_epochs(F.lit(find_exponent(shares, max_epochs, max_entropy)), max_epochs), 9))
    shares = shares.withColumn("epochs", epochs)
    used = F.col("relative") * F.col("epochs")
    total = F.lit(shares.agg(F.sum(used)).first()[0] or 1.0)
    shares = shares.select("source", (used / total).alias("weight"), "epochs")
    budget = F.round((F.col("epochs") - F.floor("epochs")) * F.col("words")).cast("long")
    weights = sums.join(shares, "source", "left").fillna({"weight": 0.0, "epochs": 1.0})
    return weights.select("source", "weight", "epochs", budget.alias("budget"))


def _drawn(docs: DataFrame) -> DataFrame:
    """Adds each document's place in its source's shuffled order, and the block that holds it."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mixture")), 1)
    docs = docs.withColumns({"mix_source": F.coalesce("source", F.lit("")), "mix_place": place})
    return docs.withColumn("mix_block", F.shiftright("mix_place", 63 - BLOCK_BITS))


def with_copies(docs: DataFrame, max_epochs: float = MAX_EPOCHS, max_entropy: float = MAX_ENTROPY) -> DataFrame:
    """All rows and columns, with the source's ``mix_weight`` and how often the mixture uses the row: ``mix_copies``.

    These two must not be columns of ``docs``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = _drawn(docs.select("doc_id", "source", words.alias("words")))
    rows = rows.select(F.col("mix_source").alias("source"), "mix_place", "mix_block", "words")

    blocks = rows.groupBy("source", "mix_block").agg(F.sum("words").alias("words")).persist()
    weights = source_weights(blocks, max_epochs, max_entropy)
    line = Window.partitionBy("source").orderBy("mix_block")
    ends = blocks.withColumn("upto", F.sum("words").over(line)).join(weights, "source")
    left = (F.col("budget") - F.col("upto") + F.col("words")).alias("left")
    ends = ends.where("upto >= budget AND upto - words < budget").select("source", "mix_block", left)

    inside = Window.partitionBy("source").orderBy("mix_place")
    last = rows.join(ends, ["source", "mix_block"]).withColumn("upto", F.sum("words").over(inside))
    last = last.where("upto - words < left").groupBy("source").agg(F.max("mix_place").alias("until"))
    plan = weights.join(last, "source", "left").select(
        F.col("source").alias("mix_source"), F.col("weight").alias("mix_weight"), "epochs", "until"
    )
    # A stored plan, one row per source, has a known size: Spark then joins it without moving the texts.
    plan = written(plan, new_folder(docs.sparkSession, "mixture"))
    blocks.unpersist()
    more = F.coalesce(F.col("mix_place") <= F.col("until"), F.lit(False)).cast("long")
    plain, columns = set_aside(docs, ["doc_id", "source"])
    rows = _drawn(plain).join(plan, "mix_source").withColumn("copies", F.floor("epochs") + more)
    return rows.select(*columns, "mix_weight", F.col("copies").alias("mix_copies"))


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, max_entropy: float = MAX_ENTROPY) -> DataFrame:
    """The mixture itself: every row as often as it is used, with the columns of ``docs``."""
    plain, columns = set_aside(docs, ["doc_id", "source", "text"])
    rows = with_copies(plain, max_epochs, max_entropy)
    return rows.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*columns)
