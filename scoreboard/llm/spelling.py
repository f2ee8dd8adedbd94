"""Spelling variants: words that differ from a more frequent one by a single letter.

A word is closed with a terminator, and all rotations of the result are sorted. A letter that may be
edited comes last in one of them, so it is enough to skip it: words that differ there share all that
stands before it, and a word without that letter has a rotation that is exactly this prefix. The words
with one prefix lie next to each other and are near; they are at most as many as there are letters,
and one more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.llm.text import read_documents
from scoreboard.session import checkpoint_root, run_folder

#: What words do not consist of.
OTHER = r"[^A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that a word must have, and how often it must occur.
LENGTH, TIMES = 5, 3

#: For each letter: the rotation in which it is last, without it. The first of equal letters in a row
#: stands for all of them when one is left out, so that each pair of words meets once.
SKIPPED = """transform(sequence(1, length(word)), i -> struct(
    concat(substr(word, i + 1), '$', left(word, i - 1)) as prefix,
    i = 1 or substr(word, i, 1) <> substr(word, i - 1, 1) as leads, false as whole))"""
ROTATED = """transform(sequence(0, length(word)), i -> struct(
    concat(substr(word, i + 1), '$', left(word, i)) as prefix, true as leads, true as whole))"""
#: Of the words with a prefix, those near to the one at hand: a whole rotation lacks the letter that
#: the others have. The most frequent comes first, then the smallest.
NEAR = """transform(
    filter(met, x -> x.word <> word and x.leads >= whole and leads >= x.whole),
    x -> struct(-x.n as less, x.word as form))"""


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for words that are long and frequent enough.

    A-Z become small letters; others stay as they are. A null text has no words.
    """
    words = docs.select(F.explode(F.split(F.translate("text", CAPITALS, SMALL), OTHER)).alias("word"))
    return words.where(F.length("word") >= LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= TIMES)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number ``n_near``, and the first of them with its ``n``."""
    rotations = words.select("word", "n", F.explode(F.expr(f"concat({SKIPPED}, {ROTATED})")).alias("turned")).select("word", "n", "turned.*")
    met = F.collect_list(F.struct("word", "n", "leads", "whole")).over(Window.partitionBy("prefix"))
    near = rotations.withColumn("met", met).where("size(met) > 1").select("word", F.expr(NEAR).alias("near")).where("size(near) > 0")
    best = near.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))
    return best.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def follow(links: DataFrame) -> DataFrame:
    """The last word that can be reached from each ``word`` over its ``root``; each step doubles the reach."""
    checkpoint_root(links.sparkSession)
    while True:
        links = links.checkpoint()
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = links.join(onward, "root", "left")
        if reached.where("next is not null").isEmpty():
            return links
        links = reached.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every word with the more frequent form that it is a variant of.

    Columns: word; form, its near word with the most occurrences, if these are at least twice its own,
    else null; root, the last word that the forms lead to, or the word itself; n, its occurrences;
    n_near, its near words; form_n, the form's occurrences. Only ``text`` is read, so repeated rows
    count each.
    """
    folder = run_folder(docs.sparkSession, "spellings")
    count_words(docs).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    found = words.join(near_words(words), "word", "left")
    form = F.when(F.col("form_n") >= 2 * F.col("n"), F.col("form"))
    found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form.isNotNull(), F.col("form_n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = docs.sparkSession.read.parquet(f"{folder}/forms")
    roots = follow(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(read_documents(spark, base_dir))
