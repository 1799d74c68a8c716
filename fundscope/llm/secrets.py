"""Find secrets in text: fixed patterns, and random strings told by character Markov models.

Three patterns find assigned secrets, access keys and long hex strings. Besides, two
first-order Markov models of characters, one of random strings and one of ordinary
identifiers, are trained on labelled samples. A string of the text is reported when
its likelihood ratio, per character, is high enough and no pattern covers it.

All of it is DataFrame expressions. A null text has no spans, like an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.text import unused

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings that the models judge.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Characters of STRING as the models see them; the place in this text is the state.
STATES = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"


def spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Array of (start, kind, end, value) of the leftmost matches; positions count code points.

    The gaps between matches and the matches themselves alternate, so their lengths add up to the positions.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["value"])
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["value"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(one))).alias("out"))

    some = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda state: state["out"])
    return F.when(text.rlike(pattern), F.filter(some, keep) if keep else some).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans of the three fixed patterns, by start, then kind."""
    secret = lambda x: F.char_length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 8
    return F.array_sort(F.concat(spans(text, ASSIGN, "assign", secret), spans(text, ACCESS, "access"), spans(text, HEX, "hex")))


def _states(value: Column) -> Column:
    """The place of each character in STATES; characters outside it are left out."""
    return F.filter(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(STATES), c) - 1), lambda k: k >= 0)


def _moves(value: Column) -> Column:
    """Number of each step from one character to the next."""
    at = _states(value)
    ends = F.arrays_zip(F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))).alias("a"), F.slice(at, 2, F.size(at)).alias("b"))
    return F.when(F.size(at) > 1, F.transform(ends, lambda x: x["a"] * len(STATES) + x["b"])).otherwise(F.array().cast("array<int>"))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each step between two characters, from rows (value, is_random).

    Only the counts of the steps, a fixed number of them, reach the driver. Null values and labels are left out.
    """
    steps = samples.where("value is not null and is_random is not null").select("is_random", F.explode(_moves(F.col("value"))).alias("move"))
    size = len(STATES)
    counts = {label: [[0] * size for _ in STATES] for label in (True, False)}
    for row in steps.groupBy("is_random", "move").count().collect():
        counts[row["is_random"]][row["move"] // size][row["move"] % size] = row["count"]
    random, ordinary = (_chances(counts[label]) for label in (True, False))
    return [math.log(x / y) for x, y in zip(random, ordinary)]


def _chances(counts: list[list[int]], weight: float = 5.0, even: float = 0.1) -> list[float]:
    """Chance of each step; where few were seen, the characters' own frequency decides.

    A part of all steps is spread evenly, so that no single rare pair makes a string look random.
    """
    seen = [sum(column) + 0.5 for column in zip(*counts)]
    return [(1 - even) * (n + weight * one / sum(seen)) / (sum(row) + weight) + even / len(row) for row in counts for n, one in zip(row, seen)]


def log_ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio a step: over 0 where a string looks more random than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    moves = _moves(value)
    return F.aggregate(moves, F.lit(0.0), lambda total, k: total + F.get(table, k)) / F.greatest(F.size(moves), F.lit(1))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", least: float = 0.7) -> DataFrame:
    """Add the array "spans" of (start, kind, end, value) to each row, by start, then kind; kind is a place in KINDS."""
    fixed, out = unused(docs, "fixed_spans"), unused(docs, "spans")
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn(fixed, pattern_spans(body))
    free = lambda x: ~F.exists(F.col(fixed), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    more = spans(body, STRING, "random", lambda x: free(x) & (log_ratio(x["value"], model) >= least))
    return found.withColumn(out, F.array_sort(F.concat(fixed, more))).drop(fixed)


def _ordinary(words: Column) -> Column:
    """Strings that people write, made of a few words: names in all cases, paths, dates, numbers and rulers."""
    low, capital = F.transform(words, F.lower), F.transform(words, F.initcap)
    number = F.abs(F.xxhash64(words))
    digits = lambda low, high: F.lpad((F.pmod(number, F.lit(high - low)) + low).cast("string"), len(str(high - 1)), "0")
    date = lambda mark: F.concat_ws(mark, digits(1980, 2040), digits(1, 13), digits(1, 29))
    ruler = F.substring(F.lit("=-_+/0123456789xX"), F.pmod(number, F.lit(17)).cast("int") + 1, F.lit(1))
    return F.array(
        F.array_join(low, ""), F.array_join(capital, ""), F.concat(F.get(low, F.lit(0)), F.array_join(F.slice(capital, 2, 9), "")),
        F.array_join(low, "_"), F.upper(F.array_join(low, "_")), F.array_join(low, "-"), F.array_join(words, "/"),
        F.concat(F.lit("/"), F.get(low, F.lit(0)), F.lit("/"), date("/"), F.lit("/"), F.array_join(F.slice(low, 2, 9), "-")),
        F.concat_ws("-", F.get(low, F.lit(0)), date("-"), digits(1, 1000)), F.concat(date(""), F.lit("000"), digits(1, 100_000)), F.repeat(ruler, F.lit(24)),
        F.concat(F.array_join(F.slice(capital, 1, 2), ""), digits(0, 100), F.array_join(F.slice(capital, 3, 2), "")), F.substring(F.lit(STATES), F.pmod(number, F.lit(40)).cast("int") + 1, F.lit(24)))


def labelled_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_docs: int = 500, max_names: int = 5_000) -> DataFrame:
    """Samples to train on, from at most max_docs texts: max_names times the ordinary strings that four words in a row make, and digests of the same words as random ones."""
    chosen = docs.select(F.col(doc_id).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(max_docs)
    found = F.regexp_extract_all(F.col(text), F.lit("[A-Za-z]{2,}"), F.lit(0))
    names = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("id"), "left_semi").select(found.alias("found")).where(F.size("found") >= 4)
             .select(F.explode(F.transform(F.sequence(F.lit(1), F.size("found") - 3, F.lit(4)), lambda i: F.slice("found", i, 4))).alias("words"))
             .distinct().orderBy(F.xxhash64("words"), "words").limit(max_names))
    digest = F.sha2(F.array_join("words", " "), 512)
    key = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    random = F.array(key, F.translate(key, "+/", "-_"), F.regexp_replace(key, "[+/]", ""), F.substring(digest, 1, 40), F.upper(F.substring(digest, 41, 40)))
    label = lambda values, is_random: F.transform(values, lambda x: F.struct(x.alias("value"), F.lit(is_random).alias("is_random")))
    return names.select(F.explode(F.concat(label(_ordinary(F.col("words")), False), label(random, True))).alias("x")).select("x.*")


def joined(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
