"""Quality rules whose thresholds follow each language and source.

Fixed floors catch what is never useful text.  All other rules compare a document
with its own kind: mergeable quantile sketches of every measure are built per
language and source, and a document fails a measure that lies far outside the
middle half of its group.  The fewer documents a group has, the more its thresholds
lean towards those of its language, and a small language's towards the corpus's; they
only ever widen by that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.text import SPACES, let, words
from storeline.session import stored

SYMBOLS = "#*$%&|<>"
#: Per measure: whether low values fail, whether high ones do, and the smallest spread taken for real.
MEASURES = {
    "word_length": (True, True, 0.5),
    "symbols_per_word": (False, True, 0.05),
    "repeated_lines": (False, True, 0.05),
    "repeated_words": (False, True, 0.05),
}
#: How many times the middle half's width a measure may lie outside it.
REACH = 6.0
#: With so many documents a group's thresholds are all its own.
OWN_DOCUMENTS = 200


def _repeated_words(w: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are sorted by hash and position, so equal ones become neighbours; each
    repeated window then counts the words up to the next one's start, three at most.
    """
    def starts(s: Column) -> Column:
        same = lambda j, k: F.coalesce(F.get(s, j)["g"] == F.get(s, k)["g"], F.lit(False))
        again = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda j: same(j, j - 1) | same(j, j + 1))
        return F.array_sort(F.transform(again, lambda j: F.get(s, j)["p"]))

    def covered(p: Column) -> Column:
        each = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda a, x: a + x)

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("g"), i.alias("p")))
    return F.when(F.size(w) > 3, let(F.sort_array(windows), lambda s: let(starts(s), covered))).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of one text as a struct; all are 0 for NULL and for a text without words."""
    text = F.coalesce(text, F.lit(""))
    no_spaces = lambda t: F.translate(t, SPACES, "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: no_spaces(line) != "")
    count = lambda c, name: c.cast("long").alias(name)
    return let(words(text), lambda w: let(lines, lambda ln: F.struct(
        count(F.size(w), "n_words"),
        count(F.length(no_spaces(text)), "word_chars"),
        count(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), "n_symbols"),
        count(F.size(ln), "n_lines"),
        count(F.size(ln) - F.size(F.array_distinct(ln)), "n_dup_lines"),
        count(_repeated_words(w), "n_repeat_words"))))


def _rates(m: Column) -> dict[str, Column]:
    per_word = lambda c: m[c] / F.greatest(m["n_words"], F.lit(1))
    return {"word_length": per_word("word_chars"), "symbols_per_word": per_word("n_symbols"),
            "repeated_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), "repeated_words": per_word("n_repeat_words")}


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _bounds(low_high: dict[str, Column]) -> Column:
    """Per measure the lowest and highest value that pass, from the group's sketches."""
    fields = []
    for name, (low, high, least) in MEASURES.items():
        q1, q3 = (F.kll_sketch_get_quantile_double(low_high[name], F.lit(q)) for q in (0.25, 0.75))
        reach = REACH * F.greatest(q3 - q1, F.lit(least))
        fields.append(F.struct((q1 - reach if low else F.lit(float("-inf"))).alias("low"),
                               (q3 + reach if high else F.lit(float("inf"))).alias("high")).alias(name))
    return F.struct(*fields)


def _blend(own: Column, wider: Column, n: Column) -> Column:
    """A group's bounds, moved towards the wider group's where those are wider, the more so the fewer documents it has."""
    share, fields = F.least(n / OWN_DOCUMENTS, F.lit(1.0)), []
    for name, (low, high, _) in MEASURES.items():
        mixed = lambda side: share * own[name][side] + (1 - share) * wider[name][side]
        fields.append(F.struct((F.least(own[name]["low"], mixed("low")) if low else own[name]["low"]).alias("low"),
                               (F.greatest(own[name]["high"], mixed("high")) if high else own[name]["high"]).alias("high")).alias(name))
    return F.struct(*fields)


def group_thresholds(measured: DataFrame, lang_col: str, source_col: str, measure_col: str = "measures") -> DataFrame:
    """Return ``(lang, source, bounds)``: what each measure may be in each group.

    Only documents that pass the fixed floors enter the sketches, so that a flood of
    junk cannot make itself the norm.  NULL languages and sources are groups too.
    """
    m = F.col(measure_col)
    fit = measured.where(~base_failed(m)).groupBy(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    own = stored(fit.agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(k) for k, r in _rates(m).items()]), "sketches")
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]]
    bounds = _bounds({k: F.col(k) for k in MEASURES}).alias("bounds")
    corpus = own.agg(*merge).where("n > 0").select(bounds).first()
    if corpus is None:
        return own.select("lang", "source", bounds)
    corpus_bounds = F.struct(*[F.struct(F.lit(b["low"]).alias("low"), F.lit(b["high"]).alias("high")).alias(k)
                               for k, b in corpus["bounds"].asDict().items()])
    by_lang = (own.groupBy(F.col("lang").alias("wide_lang")).agg(*merge).select("wide_lang", "n", bounds)
               .select("wide_lang", _blend(F.col("bounds"), corpus_bounds, F.col("n")).alias("wider")))
    joined = own.select("lang", "source", "n", bounds).join(by_lang, F.col("lang").eqNullSafe(F.col("wide_lang")))
    return stored(joined.select("lang", "source", _blend(F.col("bounds"), F.col("wider"), F.col("n")).alias("bounds")), "thresholds")


def judge(measured: DataFrame, lang_col: str = "lang", source_col: str = "source", measure_col: str = "measures") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that carry their :func:`measures`.

    A document is kept if it passes the fixed floors and no measure lies outside its
    group's thresholds.  A group of which no document passes the floors has none to apply.
    """
    limits = group_thresholds(measured, lang_col, source_col, measure_col)
    m = measured[measure_col]
    out = measured.join(limits, measured[lang_col].eqNullSafe(limits["lang"]) & measured[source_col].eqNullSafe(limits["source"]), "left")
    inside = reduce(Column.__and__, [rate.between(limits["bounds"][k]["low"], limits["bounds"][k]["high"])
                                     for k, rate in _rates(m).items()])
    failed = base_failed(m)
    return out.select(*(measured[c] for c in measured.columns), failed.alias("base_failed"),
                      (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns they came with."""
    row = F.struct(*(docs[c] for c in docs.columns))
    measured = docs.select(row.alias("row"), docs[lang_col].alias("lang"), docs[source_col].alias("source"),
                           measures(docs[text_col]).alias("measures"))
    return judge(measured).where("kept").select("row.*")
