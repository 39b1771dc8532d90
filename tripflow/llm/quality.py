"""Quality rules: base rules on length and repetition, and divergence from a language's usual text.

A document's shares of character classes and of common words are compared with
the usual shares of its language by Jensen-Shannon distance.  These references
are fixed, so that a document's verdict never depends on the other documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.words import BLANKS, packed, words
from tripflow.session import checkpoint_root
from tripflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Texts below these lengths are too short for their shares to mean anything.
MIN_CHARS_FOR_CLASSES = 200
MIN_WORDS_FOR_COMMON = 150
MAX_CLASS_DISTANCE = 0.3
MAX_COMMON_DISTANCE = 0.29

# Character classes, each counted in what the earlier ones leave.
CHARACTER_CLASSES = ("[a-z]+", r"[\x20\x09-\x0D]+", "[A-Z]+", "[0-9]+", r"[\p{L}\p{M}]+", r"""[.,;:!?'"()-]+""")

# Function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be on are this by from or an "
    "der die das und ist nicht mit den von zu ein sich auch auf dem "
    "le la les et des est une du que qui dans pour pas par sur au "
    "el los las de en y un por con para se del su al lo").split()

# Usual percentages in edited prose, rounded: character classes in the order above (the rest is
# other characters), and function words as they stand between blanks.
CLASS_REFERENCES = {
    "en": (79, 16.9, 1.7, 0.3, 0, 2.1),
    "de": (77.5, 14.6, 4, 0.3, 1.5, 2.1),
    "fr": (75.5, 16.5, 1.8, 0.3, 3.5, 2.4),
    "es": (77, 16.6, 1.7, 0.3, 2.3, 2.1),
}
COMMON_REFERENCES = {
    "en": "the 6 of 3 and 2.7 to 2.4 in 1.8 is 1 that 1 for 0.9 it 0.9 as 0.7 was 0.8 with 0.7 be 0.6 on 0.6 "
          "are 0.5 this 0.4 by 0.5 from 0.4 or 0.4 an 0.3",
    "de": "der 3.3 die 3 und 2.6 in 1.7 den 1.2 von 1 zu 1 das 0.9 mit 0.8 sich 0.7 des 0.7 auf 0.6 ist 0.7 "
          "nicht 0.6 dem 0.6 ein 0.6 auch 0.5 an 0.3",
    "fr": "de 5 la 2.8 le 2.1 et 2 les 1.7 des 1.5 en 1.1 un 1 du 1.1 une 0.9 que 0.8 est 0.8 pour 0.7 qui 0.7 "
          "dans 0.7 par 0.6 sur 0.5 au 0.6 pas 0.5 se 0.3 on 0.2",
    "es": "de 6 la 3.4 que 2.6 el 2.6 en 2.3 y 2.2 los 1.5 se 1.1 del 1.1 las 1 un 0.9 por 0.9 con 0.9 para 0.6 "
          "su 0.6 al 0.6 lo 0.4",
}
# Letters and blanks of any script together, digits, punctuation and other characters.
ANY_LANGUAGE = (97.2, 0.4, 2.4, 0)


def window_hashes(w: Column) -> Column:
    """Hash of each 3-word window of ``w``."""
    return F.when(F.size(w) > 2, F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(
        F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)))).otherwise(
            F.array().cast("array<bigint>"))


def repeated_window_words(in_order: Column) -> Column:
    """Number of words within 3-word windows that come twice or more.

    ``in_order`` has the hash ``h`` and place ``at`` of each window, sorted.
    """
    repeats = F.filter(in_order, lambda x, i: (
        x["h"] == F.get(in_order, i - 1)["h"]) | (x["h"] == F.get(in_order, i + 1)["h"]))
    return F.size(F.array_distinct(F.flatten(F.transform(
        repeats, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))).cast("long")


def class_counts(text: Column) -> Column:
    """Characters of each class in a text."""
    def split_off(rest: Column, left: tuple[str, ...], counts: list[Column]) -> Column:
        if not left:
            return F.array(*counts)
        return F.transform(F.array(F.regexp_replace(rest, left[0], "")), lambda x: split_off(
            x, left[1:], [*counts, F.length(rest) - F.length(x)]))[0]
    return split_off(text, CHARACTER_CLASSES, [])


def common_word_counts(common: Column) -> Column:
    """Number of each common word among ``common``, the common words of a text."""
    return F.transform(F.array(*map(F.lit, COMMON_WORDS)),
                       lambda c: F.size(common) - F.size(F.array_remove(common, c)))


def shares(counts: Column, total: Column) -> Column:
    """Each count's share of ``total``, then the share that they leave."""
    found = F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0))
    return F.concat(found, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(
        found, F.lit(0.0), lambda a, x: a + x))))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits of two arrays of shares: 0 to 1."""
    def part(x: Column, m: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def measures(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` and every measure of the text, which the verdict needs."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    # Each step's arrays are columns of their own, so that they are made once.
    found = docs.select(*keep, "lang", text.alias("text"), words(text).alias("w"))
    kept = [c for c in found.columns if c not in ("text", "w")]
    found = found.select(
        *kept, F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), F.length("text").alias("n_chars"), class_counts(F.col("text")).alias("classes"),
        window_hashes(F.col("w")).alias("windows"),
        F.filter("w", lambda x: x.isin(*COMMON_WORDS)).alias("common"))
    kept += ["n_words", "word_chars", "n_symbols", "n_chars"]
    found = found.select(
        *kept, (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        shares(F.col("classes"), F.col("n_chars")).alias("classes"),
        common_word_counts(F.col("common")).alias("common"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))).alias("in_order"))
    return found.select(*kept, "n_dup_lines", repeated_window_words(F.col("in_order")).alias("n_repeat_words"),
                        "classes", shares(F.col("common"), F.col("n_words")).alias("common"))


def reference(percentages: Sequence[float]) -> Column:
    """Shares from percentages, with the share that they leave."""
    return F.array(*[F.lit(x / 100) for x in (*percentages, max(0.0, 100 - sum(percentages)))])


def class_distance(lang: Column, classes: Column) -> Column:
    """Distance of character classes from the language's reference.

    Other languages may have any script, so all their letters and blanks count as one class.
    """
    merged = F.array(classes[0] + classes[1] + classes[2] + classes[4], classes[3], classes[5], classes[6])
    found = jensen_shannon_distance(merged, F.array(*[F.lit(x / 100) for x in ANY_LANGUAGE]))
    for name, percentages in CLASS_REFERENCES.items():
        found = F.when(lang == name, jensen_shannon_distance(classes, reference(percentages))).otherwise(found)
    return found


def common_distance(lang: Column, common: Column) -> Column:
    """Distance of common words from the language's reference; NULL for languages without one."""
    found = F.lit(None).cast("double")
    for name, listed in COMMON_REFERENCES.items():
        percentages = dict(zip(listed.split()[::2], map(float, listed.split()[1::2])))
        usual = reference([percentages.get(word, 0.0) for word in COMMON_WORDS])
        found = F.when(lang == name, jensen_shannon_distance(common, usual)).otherwise(found)
    return found


def judge(docs: DataFrame, *keep: Column) -> DataFrame:
    """Measures and verdict of every document, with the columns ``keep``.

    A document fails the base rules with fewer than 50 words, or if over half
    of its words lie in 3-word windows that it repeats.  Others are kept unless
    their distance from the reference of their language is too large: 0.3 for
    character classes (from 200 characters on), 0.29 for common words (from 150
    words on).  Common words are judged in English, German, French and Spanish
    only ("en-GB" is English); other languages, and documents without one, have
    a reference of character classes in common.  NULL texts count as empty.
    Returns a row per input row.
    """
    checkpoint_root(docs.sparkSession)
    measured = measures(docs, *keep).checkpoint()
    lang = F.regexp_extract(F.lower(F.coalesce("lang", F.lit(""))), "^[a-z]+", 0)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    classes = F.when(F.col("n_chars") >= MIN_CHARS_FOR_CLASSES, class_distance(lang, F.col("classes")))
    common = F.when(F.col("n_words") >= MIN_WORDS_FOR_COMMON, common_distance(lang, F.col("common")))
    return measured.select(
        *[c for c in measured.columns if c not in ("lang", "n_chars", "classes", "common")],
        base_failed.alias("base_failed"), classes.alias("class_distance"), common.alias("common_distance")
    ).withColumn("kept", ~F.col("base_failed")
                 & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                 & (F.coalesce("common_distance", F.lit(0.0)) <= MAX_COMMON_DISTANCE))


def document_quality(docs: DataFrame) -> DataFrame:
    """doc_id, measures, base_failed, kept and both distances of every document (see ``judge``)."""
    return judge(docs, F.col("doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "common_distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    NULL and empty texts have no words, so they go; repeated rows are judged alike.
    Each row is judged where it is, and none is shuffled.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text", "lang")
    return judge(rows, F.col("doc")).where("kept").select("doc.*")


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict of every row of the documents table."""
    return document_quality(read_table(spark, tables_dir, "documents"))
