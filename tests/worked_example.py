"""A seven-country world small enough to work every answer out by hand."""

from decimal import Decimal

from marketlens.sources.world import WorldTables

COUNTRY = """AAA,Alda,West,W1,100000.00,100000000,80.0,4100000.00,Republic,1
BBB,Bora,East,E1,1000000.00,100000000,60.0,100000.00,Republic,3
CCC,Cyra,West,W1,20.00,10000,78.0,310.00,Monarchy,5
DDD,Duna,East,E2,50000.00,100000,40.0,100.00,Republic,
EEE,Elva,West,W2,3333.34,1000000,70.0,19000.00,Monarchy,99
FFF,Fara,East,E1,0.00,10000000,50.0,50000.00,Republic,
GGG,Gelt,Polar,P1,1000.00,0,65.0,0.00,Territory,"""

CITY = """1,Alda City,AAA,10000000
2,Alda Port,AAA,20000000
3,Bora North,BBB,40000000
4,Bora South,BBB,40000000
5,Cyra Town,CCC,3500
6,Duna Camp,DDD,5000
7,Nowhere,,-1"""

LANGUAGE = """AAA,La,T,100.0
BBB,La,T,60.0
BBB,Lb,T,45.0
CCC,La,T,100.0
DDD,La,T,10.0
DDD,Lb,T,20.0
DDD,Lc,T,30.0
DDD,Ld,F,40.0
EEE,Lb,T,50.0
EEE,Lc,F,30.0
EEE,Ld,F,20.0
ZZZ,Le,F,120.0"""

COUNTRY_SCHEMA = (
    "Code string, Name string, Continent string, Region string, SurfaceArea decimal(18,2), "
    "Population bigint, LifeExpectancy decimal(4,1), GNP decimal(18,2), GovernmentForm string, Capital bigint"
)
CITY_SCHEMA = "ID bigint, Name string, CountryCode string, Population bigint"
LANGUAGE_SCHEMA = "CountryCode string, Language string, IsOfficial string, Percentage decimal(4,1)"


def _parse(text, types):
    rows = []
    for line in text.splitlines():
        values = []
        for raw, kind in zip(line.split(","), types):
            if raw == "":
                values.append(None)
            elif kind == "int":
                values.append(int(raw))
            elif kind == "dec":
                values.append(Decimal(raw))
            else:
                values.append(raw)
        rows.append(tuple(values))
    return rows


def world(spark, extra_languages=()):
    country = spark.createDataFrame(
        _parse(COUNTRY, ["s", "s", "s", "s", "dec", "int", "dec", "dec", "s", "int"]), COUNTRY_SCHEMA
    )
    city = spark.createDataFrame(_parse(CITY, ["int", "s", "s", "int"]), CITY_SCHEMA)
    langs = _parse(LANGUAGE, ["s", "s", "s", "dec"]) + list(extra_languages)
    lang = spark.createDataFrame(langs, LANGUAGE_SCHEMA)
    return WorldTables.of(country, city, lang)
