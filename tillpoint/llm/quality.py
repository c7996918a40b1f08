"""Quality rules from how far a text's histograms lie from its language's.

Readable prose of one language uses character classes and common words in
stable shares. Each document gets two histograms, one of character classes and
one of common words, and is compared with the average of every reference
language by Jensen-Shannon distance. It fails if even the nearest language is
too far away, by both histograms together or by its common words alone. Short
texts have noisy histograms, so each comparison has a minimum length.

Everything is built-in expressions. Only the references, whose size the word
lists below fix, pass through the driver, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen

# Very common words of each reference language.
COMMON_WORDS = {
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "en": "the of and to in a is that it for was on are as with be this by at from",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas ne",
}

WORD_BREAK = "[ \\t-\\r]+"
# Counted character classes; what is left over counts as plain letters.
SYMBOL = "[#*$%&|<>]"
CHARACTER_CLASSES = ["\\p{Lu}", "\\p{N}", SYMBOL, "[\\p{P}&&[^#*%&]]"]

# A text fails if its two distances together exceed the first limit, or if its word
# distance exceeds this share of the one that a text without any common word has.
# Both were chosen on one half of a set of labelled documents and confirmed on the other.
MOST_DISTANCE = 0.44
MOST_WORD_SHARE = 0.975
# Sizes below which a distance isn't taken and counts as 0.
LEAST_CHARACTERS = 200
LEAST_WORDS = 50

WINDOW = 3
_LISTED = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
_FIRST_CODE = 33


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and the histograms ``characters`` and ``common`` of every text.

    ``n_repeat_words`` counts the words inside windows of three words found
    more than once; windows are compared by 64-bit hashes, and only texts with
    two equal hashes are sorted to find where the windows lie. A null text has
    no words. Columns named like the new ones are replaced.
    """

    def window_hash(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, WINDOW)])

    def same_as_neighbour(x: Column, j: Column) -> Column:
        return (x["h"] == F.get("_placed", j - 1)["h"]) | (x["h"] == F.get("_placed", j + 1)["h"])

    def count_of(code: int) -> Column:
        """Every listed word is one character of ``_codes``."""
        return F.length("_codes") - F.length(F.replace(F.col("_codes"), F.lit(chr(code))))

    codes = range(_FIRST_CODE, _FIRST_CODE + len(_LISTED))
    listed = F.array(*map(F.lit, _LISTED))
    value = F.coalesce(F.col(text), F.lit(""))
    placed = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = F.flatten(
        F.transform(F.filter("_placed", same_as_neighbour), lambda x: F.array(*[x["i"] + k for k in range(WINDOW)]))
    )
    # Each step reads the results of the one before.
    steps = [
        {
            "_words": F.array_remove(F.split(value, WORD_BREAK), ""),
            "_lines": F.filter(F.split(value, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
            "_rest": F.regexp_replace(value, "[\\p{Ll} ]+", ""),
        },
        {
            "_hashes": F.slice(
                F.transform("_words", window_hash), F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
            ),
            "_codes": F.array_join(
                F.transform(
                    F.filter("_words", lambda w: w.isin(_LISTED)),
                    lambda w: F.char(F.array_position(listed, w) + (_FIRST_CODE - 1)),
                ),
                "",
            ),
            "_others": F.array(*[F.regexp_count("_rest", F.lit(c)) for c in CHARACTER_CLASSES]),
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        },
        {
            "_placed": F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), placed),
            "n_symbols": F.col("_others")[CHARACTER_CLASSES.index(SYMBOL)].cast("bigint"),
            "characters": F.concat(
                F.array(F.col("word_chars").cast("int") - sum(F.col("_others")[i] for i in range(len(CHARACTER_CLASSES)))),
                "_others",
            ),
            "common": F.array(F.col("n_words").cast("int") - F.length("_codes"), *map(count_of, codes)),
        },
        {"n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("bigint")},
    ]
    for step in steps:
        docs = docs.withColumns(step)
    return docs.drop("_words", "_lines", "_rest", "_hashes", "_codes", "_others", "_placed")


def language_references(measured: DataFrame, lang: str = "lang") -> dict[str, tuple[list[float], list[float]]]:
    """Average histograms (character classes, common words) of each listed language.

    All documents of sufficient length count, each with the same weight, so a
    few very long ones don't decide. Languages without documents are left out.
    """
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(_LISTED) + 1}
    total = {"characters": F.col("word_chars"), "common": F.col("n_words")}
    long_enough = (F.col("n_words") >= LEAST_WORDS) & (F.col("word_chars") >= LEAST_CHARACTERS)
    means = [F.avg(F.col(c)[i] / total[c]).alias(f"{c}{i}") for c, n in sizes.items() for i in range(n)]
    known = measured.where(F.col(lang).isin(list(COMMON_WORDS)))
    found = known.where(long_enough).groupBy(F.col(lang).alias("lang")).agg(*means).collect()
    return {
        r["lang"]: tuple([r[f"{c}{i}"] for i in range(n)] for c, n in sizes.items())
        for r in sorted(found, key=lambda r: r["lang"])
    }


def js_distance(counts: Column, total: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between counts and a reference distribution."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    pairs = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: part(c / total, q) + part(q, c / total))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x) / 2))


def judge(measured: DataFrame, references: dict[str, tuple[list[float], list[float]]], lang: str = "lang") -> DataFrame:
    """Add both distances, ``base_failed`` and ``kept`` to measured documents.

    Without any reference the distances are null and only the base rules
    decide. Texts labelled with a language that has no reference may lack
    common words.
    """

    def nearest(counts: Column, total: Column, which: int) -> Column:
        each = [js_distance(counts, total, r[which]) for r in references.values()]
        return F.array_min(F.array(*each)) if each else F.lit(None).cast("double")

    characters, words = F.coalesce("character_distance", F.lit(0.0)), F.coalesce("word_distance", F.lit(0.0))
    no_common_word = F.array(F.lit(1), *[F.lit(0)] * len(_LISTED))
    most_words = F.coalesce(MOST_WORD_SHARE * nearest(no_common_word, F.lit(1), 1), F.lit(1.0))
    unlisted = F.col(lang).isNotNull() & ~F.col(lang).isin(list(references))
    return (
        measured.withColumns(
            {
                "character_distance": F.when(F.col("word_chars") >= LEAST_CHARACTERS, nearest(F.col("characters"), F.col("word_chars"), 0)),
                "word_distance": F.when(F.col("n_words") >= LEAST_WORDS, nearest(F.col("common"), F.col("n_words"), 1)),
                "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            }
        )
        .withColumn(
            "kept",
            ~F.col("base_failed") & (characters + words <= MOST_DISTANCE) & (unlisted | (words <= most_words)),
        )
        .drop("characters", "common")
    )


def verdicts(docs: DataFrame) -> DataFrame:
    """The counts and verdict of every document, without its text.

    The measured counts are stored once; they are small beside the texts.
    """
    measured = frozen(measure(docs.select("doc_id", "lang", "text")).drop("text"))
    return judge(measured, language_references(measured)).drop("lang")


def readable(docs: DataFrame) -> DataFrame:
    """Documents that pass, with their own columns.

    Texts are read twice instead of being shuffled or stored once more.
    """
    plain = docs.select([F.col(c).alias(f"c{i}") for i, c in enumerate(docs.columns)])
    names = {c.lower(): f"c{i}" for i, c in enumerate(docs.columns)}
    measured = measure(plain, names["text"])
    judged = judge(measured, language_references(measured, names["lang"]), names["lang"])
    # The partition id keeps the optimizer from copying the whole measurement into the filter.
    kept = judged.withColumn("kept", F.col("kept") & (F.spark_partition_id() >= 0)).where("kept")
    return kept.select([F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
