"""Where to go next: shortlists, look-alikes, and the order of languages and cities."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import decimal_literal, per_capita_rounded, round_ratio, scaled_whole
from marketlens.operators.frontier import frontier
from marketlens.operators.neighbours import nearest_neighbours
from marketlens.operators.normalize import minmax_normalize
from marketlens.operators.ranking import exclusive_prefixes, top_per_group
from marketlens.plans.markets import market_base, market_measures
from marketlens.sources.store import shared_folder
from marketlens.sources.world import WorldTables

#: Languages whose exact gains are counted at once; markets then differ in at most 2 to this power ways.
COUNTED_TOGETHER = 12


def market_frontier(t: WorldTables) -> DataFrame:
    """Markets that no other beats in population, income per head and life expectancy at once.

    Whatever weights a score gives the three, its best market is among them. Markets equal in all three are
    listed together.
    """
    m = market_base(t).withColumns({"_gnp": scaled_whole(F.col("GNP"), 2).cast("long"), "_life": scaled_whole(F.col("LifeExpectancy"), 1).cast("long")})
    best = frontier(m, "Population", "_gnp", "_life")
    income = per_capita_rounded(F.col("GNP"), F.col("Population"), 2)
    return m.join(best, ["Population", "_gnp", "_life"], "left_semi").select("Code", "Name", "Population", income.alias("GNPperCapita"), "LifeExpectancy")


def similar_markets(t: WorldTables, k: int = 5) -> DataFrame:
    """The `k` other markets most like each market in size, income per head and life expectancy.

    Likeness is the distance of the three norms. Markets with equal norms are searched as one, which
    offers at most k + 1 of them to others.
    """
    measures = {"_p": F.col("ln_pop"), "_g": F.col("pc"), "_e": F.col("LifeExpectancy")}
    norms = minmax_normalize(market_measures(t).select("Code", "ln_pop", "pc", "LifeExpectancy"), measures)
    shared_folder(norms.sparkSession)
    norms = norms.select("Code", F.array(*[F.coalesce(name, F.lit(0.0)) for name in measures]).alias("at")).checkpoint()
    places = norms.groupBy("at").agg(F.min("Code").alias("place")).checkpoint()
    placed = norms.join(places, "at").select("place", "Code")
    offered = top_per_group(placed, ["place"], [F.asc("Code")], k + 1, keep_ties=False).checkpoint()

    near = nearest_neighbours(places, "place", "at", k)
    others = near.join(offered.select(F.col("place").alias("other"), "Code"), "other").select("place", "Code", "distance")
    options = offered.select("place", "Code", F.lit(0.0).alias("distance")).union(others)
    best = top_per_group(options, ["place"], [F.asc("distance"), F.asc("Code")], k + 1, keep_ties=False)
    lists = best.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("distance", F.col("Code").alias("similar")))).alias("options"))
    found = placed.join(lists, "place").select("Code", F.slice(F.filter("options", lambda x: x["similar"] != F.col("Code")), 1, k).alias("options"))
    return found.select("Code", F.posexplode("options").alias("at", "found")).select(
        "Code", (F.col("at") + 1).cast("int").alias("position"), F.col("found.similar").alias("similar_code"), F.col("found.distance").alias("distance")
    )


def official_languages(t: WorldTables) -> DataFrame:
    """Each market's `Code` and `Population` with every language that is official there, once."""
    rows = t.countrylanguage.where((F.col("IsOfficial") == "T") & F.col("Language").isNotNull())
    spoken = rows.select(F.col("CountryCode").alias("Code"), "Language").distinct()
    return spoken.join(market_base(t).select("Code", "Population"), "Code")


def language_bundles(t: WorldTables) -> DataFrame:
    """The markets of every official language that at least two markets share."""
    spoken = official_languages(t)
    shared = spoken.groupBy("Language").agg(F.count(F.lit(1)).alias("markets")).where("markets > 1")
    return spoken.join(shared.select("Language"), "Language", "left_semi").select("Language", "Code", "Population")


def language_overlap(bundles: DataFrame) -> DataFrame:
    """Markets, pairs of markets and inhabitants that share each language of `language_bundles`.

    Pairs follow from the number of markets and are never listed.
    """
    people = F.sum(F.col("Population").cast("decimal(20,0)")).cast("bigint")
    counts = bundles.groupBy("Language").agg(F.count(F.lit(1)).alias("market_count"), people.alias("total_population"))
    pairs = F.expr("market_count * (market_count - 1) div 2")
    return counts.select("Language", "market_count", pairs.alias("pair_count"), "total_population")


def localization_rollout(t: WorldTables, share: float = 0.5) -> DataFrame:
    """The order of languages that opens the most people not yet reached with each step.

    A market opens with the first of its official languages. The plan ends when open markets hold
    `share` of all markets' inhabitants, or when no language opens another one.

    What a language once gained is never less than what it gains later. So languages are read in the
    order of their first gains, and only the best few are counted exactly: markets are grouped by
    which of these they speak, and the driver receives one row for each combination. It then takes
    steps until a language outside the few might be better, and counts the best few anew.
    """
    spark = t.country.sparkSession
    shared_folder(spark)
    spoken = official_languages(t).checkpoint()
    people = F.sum(F.col("Population").cast("decimal(20,0)"))
    markets = spoken.groupBy("Code", "Population").agg(F.collect_set("Language").alias("languages")).checkpoint()
    firsts = spoken.groupBy("Language").agg(people.alias("gain")).orderBy(F.desc("gain"), F.asc("Language"))
    unread = ((-int(row.gain), row.Language.encode()) for row in firsts.toLocalIterator())
    total = int(market_base(t).agg(people).first()[0] or 0)
    wanted, reached, steps = Fraction(Decimal(str(share))) * total, 0, []

    bounds, following = [], next(unread, None)
    while reached < wanted:
        # The best few by their bounds; `following` is the best of all languages never counted.
        while following and (len(bounds) < COUNTED_TOGETHER or following < sorted(bounds)[COUNTED_TOGETHER - 1]):
            bounds.append(following)
            following = next(unread, None)
        bounds.sort()
        few, bounds = [name for _, name in bounds[:COUNTED_TOGETHER]], bounds[COUNTED_TOGETHER:]
        if not few:
            break
        rival = min([b for b in (following, bounds[0] if bounds else None) if b], default=(1, b""))
        groups = _combinations(markets, [name.decode() for name in few], [step[1] for step in steps])
        while True:
            gains = [(-sum(p for mask, _, p in groups if mask >> i & 1), name, i) for i, name in enumerate(few)]
            gain, name, i = min(gains)
            if reached >= wanted or gain == 0 or (gain, name) > rival:
                break
            opened = [group for group in groups if group[0] >> i & 1]
            groups = [group for group in groups if not group[0] >> i & 1]
            reached -= gain
            steps.append((len(steps) + 1, name.decode(), sum(n for _, n, _ in opened), -gain, 100 * reached / total))
        bounds += [(gain, name) for gain, name, _ in gains if gain]
    return spark.createDataFrame(steps, "step int, Language string, new_markets bigint, new_population bigint, reached_perc double")


def _combinations(markets: DataFrame, few: list[str], opened: list[str]) -> list[tuple[int, int, int]]:
    """Which of a few languages are spoken in markets not yet open, as bits, with the number of markets and people."""
    speaks = [F.when(F.array_contains("languages", F.lit(name)), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(few)]
    rows = markets
    if opened:
        rows = rows.where(~F.arrays_overlap("languages", F.array(*[F.lit(name) for name in opened])))
    groups = rows.groupBy(sum(speaks[1:], speaks[0]).alias("mask")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Population").cast("decimal(20,0)")).alias("people"))
    return [(row.mask, row.n, int(row.people)) for row in groups.where("mask > 0").collect()]


def city_rollout_plan(t: WorldTables, share: float = 0.5) -> DataFrame:
    """The fewest cities of each market that together hold `share` of its city population, largest first.

    Cities of a market are first summed by size class, eight to each doubling of population, to find
    the classes that the plan can reach into. Only their cities are put in order, range by range, so
    a market with many cities is sorted in parts.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    markets = market_base(t).select("Code")
    cities = t.city.where("Population > 0").select(F.col("CountryCode").alias("Code"), "ID", F.col("Name").alias("city"), "Population")
    digits = F.length(F.bin("Population"))
    step = F.expr("shiftright(Population, greatest(length(bin(Population)) - 4, 0)) & 7")
    cities = cities.join(markets, "Code", "left_semi").withColumns({"size_class": (digits * 8 + step).cast("int"), "people": F.col("Population").cast("decimal(20,0)")})

    classes = cities.groupBy("Code", "size_class").agg(F.sum("people").alias("held"))
    larger = classes.groupBy("Code").agg(F.sum("held").alias("total"), F.collect_list(F.struct("size_class", "held")).alias("classes"))
    above = F.aggregate("classes", F.lit(0).cast("decimal(38,0)"), lambda total, c: (total + F.when(c["size_class"] > F.col("size_class"), c["held"]).otherwise(F.lit(0))).cast("decimal(38,0)"))
    reached = larger.withColumn("size_class", F.explode("classes.size_class")).where(above < F.col("total") * decimal_literal(share)).select("Code", "size_class", "total")

    candidates = cities.join(reached, ["Code", "size_class"]).withColumn("one", F.lit(1).cast("long"))
    ordered = exclusive_prefixes(candidates, ["Code"], [F.desc("Population"), F.asc("ID")], {"before": ("sum", "people"), "earlier": ("sum", "one")})
    taken = ordered.where(F.col("before") < F.col("total") * decimal_literal(share))
    return taken.select(
        "Code",
        (F.col("earlier") + 1).cast("bigint").alias("city_order"),
        "ID",
        "city",
        F.col("Population").alias("city_population"),
        round_ratio((F.col("before") + F.col("people")) * 100, F.col("total"), 2).alias("cumulative_perc"),
    )
