"""Personal data in whole texts: fixed patterns first, then what their contexts reveal.

E-mail and network addresses, payment cards and phone numbers are found by pattern. They
are the seeds of a bootstrap. The last two words before a seed, the last three, and a label
such as `tel:` are its contexts. Contexts that introduce many different seeds are trusted,
and numbers that no pattern recognises are taken for personal data where a trusted context
introduces them. Trust is computed on the
graph of contexts and values over several rounds: values found in one context lend weight
to the others they occur in.

All of it is column expressions, joins and aggregates. Patterns use possessive repeats, so
a long run of letters or digits is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as T
from marketlens.llm.joins import small_side
from marketlens.sources.store import shared_folder

_LOCAL = "[A-Za-z0-9._%+-]"
#: The first digit of a run. Looking back after the digit and not before it saves a look back from every other character.
_RUN_START = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])"


def _parts_fit(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(match: Column) -> Column:
    digits = F.regexp_replace(match, "[ -]", "")
    return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)


def _is_phone(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", "")).between(8, 15)


#: Kind, what every match contains, the pattern, and what its matches must pass. All but the first contain a digit.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda match: F.lit(True)),
    ("ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _parts_fit),
    ("card", "", rf"{_RUN_START}(?:[ -]?+[0-9]){{15,}}+", _is_card),
    ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
#: Numbers of five digits or more, which may be identifiers.
NUMBER = rf"{_RUN_START}(?:[ -]?+[0-9]){{4,}}+"
#: A context must introduce this many different seeds, and be followed by personal data this often.
LEAST_SEEDS, TRUST, ROUNDS = 5, 0.5, 3
#: A word, or its end, that announces a value.
LABEL = r"[^ \t-\r0-9:=]++[:=]"
#: Characters before a match in which its contexts lie, and matches that are placed together.
REACH, BLOCK = 80, 256


def spans(text: Column, part: str, pattern: str, accept: Callable[[Column], Column], kind: str) -> Column:
    """The accepted matches as (kind, start, end, value, contexts), in code points with an exclusive end.

    Only texts that contain `part` are searched. Contexts are hashes of what stands between a match and the one
    before it. Matches are placed block by block, as an array that grows by one element at a time is copied each time.
    """

    def length(parts: Column, first: Column) -> Column:
        return F.aggregate(F.slice(parts, first + 1, F.lit(BLOCK)), F.lit(0), lambda total, part: total + F.length(part))

    def step(done: Column, i: Column, gaps: Column, matches: Column) -> Column:
        start = done["at"] + F.length(gaps[i])
        end = start + F.length(matches[i])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), matches[i].alias("value"), _contexts(gaps[i]).alias("contexts"))
        return F.struct(end.alias("at"), F.when(accept(matches[i]), F.concat(done["found"], F.array(found))).otherwise(done["found"]).alias("found"))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,contexts:array<bigint>>>")

    def blocks(gaps: Column, matches: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(matches) - 1, F.lit(BLOCK))
        begin = F.array(F.lit(0))
        starts = F.aggregate(firsts, begin, lambda at, first: F.concat(at, F.array(F.element_at(at, -1) + length(gaps, first) + length(matches, first))))

        def placed(first: Column, start: Column) -> Column:
            numbers = F.sequence(first, F.least(first + BLOCK, F.size(matches)) - 1)
            return F.aggregate(numbers, F.struct(start.alias("at"), empty.alias("found")), lambda done, i: step(done, i, gaps, matches), lambda done: done["found"])

        return T.let(starts, lambda known: F.flatten(F.transform(firsts, lambda first, number: placed(first, known[number]))))

    def all_placed(matches: Column) -> Column:
        return F.when(F.size(matches) > 0, T.let(F.split(text, pattern, -1), lambda gaps: blocks(gaps, matches))).otherwise(empty)

    return F.when(F.contains(text, F.lit(part)), T.let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), all_placed)).otherwise(empty)


def _pair(first: Column, second: Column) -> Column:
    return F.xxhash64(F.concat(first, F.lit(" "), second))


def _contexts(gap: Column) -> Column:
    """Hashes of the last two and three words of the text before a match, and of a label at its end."""

    def hashes(tail: Column) -> Column:
        label = F.regexp_extract(tail, rf"({LABEL})[ \t-\r]*$", 1)
        last = lambda words, n: F.element_at(words, -n)
        several = T.let(
            T.words(tail),
            lambda w: F.array(F.when(F.size(w) > 1, _pair(last(w, 2), last(w, 1))), F.when(F.size(w) > 2, F.xxhash64(_pair(last(w, 3), last(w, 2)), last(w, 1)))),
        )
        return F.array_compact(F.concat(several, F.array(F.when(label != "", F.xxhash64(label)))))

    return T.let(F.lower(F.substring(gap, -REACH, REACH)), hashes)


def _found(docs: DataFrame, key: str) -> DataFrame:
    """Seeds and other numbers of every text, each with its context."""
    text = T.or_empty(F.col("text"))
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), text.alias("text"), text.rlike("[0-9]").alias("has_digit"))
    email, *others = [spans(F.col("text"), part, pattern, accept, kind) for kind, part, pattern, accept in KINDS]
    number = spans(F.col("text"), "", NUMBER, lambda match: F.lit(True), "number")
    with_digit = lambda found: F.when(F.col("has_digit"), found).otherwise(F.array())
    rows = rows.withColumns({"seeds": F.concat(email, with_digit(F.concat(*others))), "numbers": with_digit(number)})
    rows = rows.withColumn("numbers", F.filter("numbers", lambda n: ~F.exists("seeds", lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"]))))
    return rows.select("key", "text_id", "seeds", "numbers")


def _uses(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of the contexts occurs in all texts, whatever follows it."""
    text = F.lower(T.or_empty(F.col("text")))
    later = lambda w, n: F.slice(w, F.lit(n), F.greatest(F.size(w), F.lit(1)))
    pairs = lambda w: F.zip_with(w, later(w, 2), _pair)
    several = T.let(T.words(text), lambda w: T.let(pairs(w), lambda two: F.concat(two, F.zip_with(two, later(w, 3), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))))))
    labels = F.transform(F.regexp_extract_all(text, F.lit(LABEL), F.lit(0)), lambda label: F.xxhash64(label))
    return docs.select(F.explode(F.concat(several, labels)).alias("context")).join(small_side(contexts), "context").groupBy("context").agg(F.count("*").alias("uses"))


def _plausible(docs: DataFrame, contexts: DataFrame, edges: DataFrame) -> DataFrame:
    """The contexts that could still be trusted after counting their uses in the texts with an at sign.

    Common pairs of words are mostly used without a number after them. A few texts show that already,
    so their uses need not be counted in all the others.
    """
    most = edges.groupBy("context").agg(F.sum("times").alias("most"))
    seen = _uses(docs.where(F.col("text").contains("@")), contexts)
    return contexts.join(most, "context").join(seen, "context", "left").where(F.coalesce("uses", F.lit(0)) * TRUST <= F.col("most")).select("context").checkpoint()


def trusted_contexts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """`context`, `kind` and `trust` of the contexts that reliably introduce personal data.

    Each round weighs a context by the values it introduces: seeds count in full, other
    numbers as much as the best context they occur in did the round before, and every other
    use of the two words counts against it.
    """
    every = found.select(F.explode(F.concat("seeds", "numbers")).alias("s")).select("s.kind", "s.value", F.explode("s.contexts").alias("context"))
    edges = every.groupBy("context", "kind", F.xxhash64("value").alias("value")).agg(F.count("*").alias("times"))
    seeded = edges.where("kind <> 'number'").groupBy("context").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    contexts = _plausible(docs, seeded.select("context"), edges)
    edges = edges.join(contexts, "context").join(_uses(docs, contexts), "context").checkpoint()
    seeds, numbers = edges.where("kind <> 'number'"), edges.where("kind = 'number'").drop("kind")
    weights = seeds.groupBy("context", "kind", "uses").agg(F.sum("times").alias("sure"))
    trust = weights.select("context", "kind", (F.col("sure") / F.col("uses")).alias("trust"))
    for _ in range(ROUNDS):
        best = numbers.join(trust, "context").groupBy("value", "kind").agg(F.max("trust").alias("belief"))
        lent = numbers.join(best, "value").groupBy("context", "kind").agg(F.sum(F.col("times") * F.col("belief")).alias("lent"))
        sure = F.col("sure") + F.coalesce("lent", F.lit(0.0))
        trust = weights.join(lent, ["context", "kind"], "left").select("context", "kind", (sure / F.col("uses")).alias("trust")).checkpoint()
    return trust.where(F.col("trust") >= TRUST)


def find_personal_data(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """`key`, `seeds` (by pattern) and `learned` (by context) of every row, as arrays of spans.

    Spans are structs of kind, start and end in code points, the end exclusive, in order. Texts may be of
    any length, and other columns of `docs` may have any names. A
    learned span has the kind its context introduces most reliably and never overlaps a
    seed. Null and empty texts have none; repeated rows are reported each.
    """
    shared_folder(docs.sparkSession)
    found = _found(docs, key).checkpoint()
    trusted = trusted_contexts(docs, found)
    kinds = trusted.groupBy("context").agg(F.max(F.struct("trust", "kind")).alias("best"))
    numbers = found.select("text_id", F.explode("numbers").alias("n")).select("text_id", "n.start", "n.end", F.explode("n.contexts").alias("context"))
    places = numbers.join(kinds, "context").groupBy("text_id", "start", "end").agg(F.max("best").alias("best"))
    learned = places.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("best.kind", "start", "end"))).alias("learned"))
    seeds = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(learned, "text_id", "left").select(F.col("key").alias(key), seeds.alias("seeds"), F.coalesce("learned", none).alias("learned"))
