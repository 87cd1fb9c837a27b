"""Segment migration against a comparison of the two full segmentations."""

import pytest

from marketlens import jobs
from marketlens.plans import scoring
from marketlens.plans.revisions import refreshed_country
from marketlens.sources.world import WorldTables, load_revisions, load_world_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_migration_brute_force(spark, data_dir, folder):
    location = f"{data_dir}/{folder}"
    t = load_world_tables(spark, location)
    after = WorldTables(refreshed_country(load_revisions(spark, location), t.country), t.city, t.countrylanguage)
    seg = lambda tables: {r.CountryCode: (r.CountryName, r.Region, r.market_type)
                          for r in scoring.vv_market_segmentation(tables).collect()}
    old, new = seg(t), seg(after)
    expected = set()
    for code in set(old) | set(new):
        o, n = old.get(code), new.get(code)
        if (o and o[2]) != (n and n[2]):
            name, region = (n or o)[:2]
            expected.add((code, name, region, o and o[2], n and n[2]))
    got = jobs.segment_migration(spark, location).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    assert expected
