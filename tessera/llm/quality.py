"""Quality rules on documents, with a second opinion from the host that they come from.

Every document is measured by built-in functions alone: words, symbols, equal
lines and words in repeated eight-word windows.  A document that is very short
or repeats itself fails at once.  Weaker signs (many symbols, many equal
lines) are common in good documents too, so they are weighed against the
host's record: the odds that a document of this host fails, times the square
of how far its strongest sign exceeds the usual limit, must be better than
even to reject it.  On a host that mostly fails any weak sign is enough; on an
ordinary host it takes a strong one.  A host's failure rate is shrunk towards the mean of all hosts by
a beta prior fitted to the hosts themselves, so that a host with few documents
is not judged by one bad page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

BLANK = " \t\n\x0b\x0c\r"
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Weak signs: symbols in percent of words, equal lines in percent of lines with words.
MAX_SYMBOL_PERCENT, MAX_EQUAL_LINE_PERCENT = 10, 30
#: The odds of failure grow with this power of a weak sign's excess over its limit.
SIGN_POWER = 2


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in ``words``."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))

    def covered(places: Column) -> Column:
        # places ascend; each covers WINDOW words or as many as lie before the next one
        step = lambda x, k: F.when(k == F.size(places) - 1, WINDOW).otherwise(F.least(F.lit(WINDOW), F.get(places, k + 1) - x))
        return F.aggregate(F.transform(places, step), F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(windows, k)["text"] == F.get(windows, other)["text"], F.lit(False))
        hits = F.filter(windows, lambda _, k: same(k, k + 1) | ((k > 0) & same(k, F.greatest(k - 1, F.lit(0)))))
        return bind(F.array_sort(F.transform(hits, lambda w: w["at"])), covered)

    exact = bind(
        F.array_sort(F.transform(starts, lambda i: F.struct(F.array_join(F.slice(words, i, WINDOW), " ").alias("text"), i.alias("at")))),
        repeated)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    some = bind(hashes, lambda h: F.size(F.array_distinct(h)) < F.size(h))
    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= WINDOW, none).when(some, exact).otherwise(none)


def measures(text: Column) -> Column:
    """A struct with the measures of one text (null: no words)."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, BLANK, "") != "")
    by_word = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    by_line = bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        by_word.alias("words"), by_line.alias("lines"),
        F.char_length(F.translate(text, BLANK, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))


def failure_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates by the method of moments, from ``n`` and ``failed`` of each host.

    Hosts count by their documents.  With one host, or rates that all agree,
    the prior has the weight of one thousand documents.
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("square")).first()
    if not total.n:
        return 1.0, 1.0
    mean = total.failed / total.n
    # the spread beyond what chance gives to hosts of these sizes
    inside = mean * (1 - mean)
    spread = (total.square / total.n - mean * mean) - inside * total.hosts / total.n
    weight = min(1000.0, max(1.0, inside / spread - 1)) if spread > 0 else 1000.0
    return max(mean, 1e-6) * weight, max(1 - mean, 1e-6) * weight


def judge(documents: DataFrame, keys: list[str], host: str = "source") -> DataFrame:
    """Measure every document and decide which ones to keep.

    documents: ``text`` (null: no words), the ``host`` column (null is a host of
    its own) and ``keys``, which are returned.  Adds ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``host_rate`` and ``kept``.  One row per input row.
    """
    rows = documents.select(*[F.col(f"`{k}`") for k in keys], F.col(f"`{host}`").cast("string").alias("_host"), measures(F.col("text")).alias("_m"))
    words = F.col("_m.words.n_words")
    # how many times its limit each weak sign reaches; above one the sign is there
    excess = lambda count, whole, percent: count * 100 / (F.greatest(whole, F.lit(1)) * percent)
    measured = rows.select(
        *keys, "_host", words.alias("n_words"), "_m.word_chars", "_m.n_symbols", "_m.lines.n_dup_lines", "_m.words.n_repeat_words",
        F.greatest(excess(F.col("_m.n_symbols"), words, MAX_SYMBOL_PERCENT),
                   excess(F.col("_m.lines.n_dup_lines"), F.col("_m.lines.n_lines"), MAX_EQUAL_LINE_PERCENT)).alias("_sign"),
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT))
    measured = stored(measured, "quality-measures")
    hosts = stored(measured.groupBy("_host").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("base_failed") | (F.col("_sign") > 1), 1)).alias("failed")), "hosts")
    a, b = failure_prior(hosts)
    rates = hosts.select(F.col("_host").alias("_of"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    joined = measured.join(rates, F.col("_host").eqNullSafe(F.col("_of")))
    likely = F.col("host_rate") * F.pow("_sign", F.lit(SIGN_POWER)) > 1 - F.col("host_rate")
    return joined.withColumn("kept", ~F.col("base_failed") & ~((F.col("_sign") > 1) & likely)).drop("_host", "_of", "_sign")


def keep_good(documents: DataFrame, host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns.

    Documents are stored with their measures, so that only the table of hosts
    has to be joined and no text is shuffled.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = documents.select(whole.alias("row"), F.col("text"), F.col(f"`{host}`").alias("host"))
    return judge(rows, ["row"], "host").where("kept").select("row.*")
