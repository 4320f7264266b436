"""Style and catalog files read into the shapes of the style and catalog tables."""

import json
import tempfile

from placeframe.operators import regions as R
from placeframe.operators import styles as S
from placeframe.sources.configs import read_catalog_file, read_style_files


def test_style_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rules = [{"keys": list(keys), "values": values} for keys, values in S.DEFAULT_STYLE_SPEC]
    with open(f"{folder}/default.style", "w") as fh:
        json.dump(rules, fh, indent=2)
    table = read_style_files(spark, f"{folder}/default.style")
    assert {r.style_id for r in table.collect()} == {"default"}
    assert table.count() == 29
    style = S.load_style(table, "default")
    want = S.default_style()
    assert [r.patterns for r in style.rules] == [r.patterns for r in want.rules]
    assert [r.values for r in style.rules] == [r.values for r in want.rules]


def test_catalog_file(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up catalog in the usual FeatureCollection shape.
    features = [
        {"type": "Feature", "properties": {"id": "europe", "name": "Europe",
                                           "urls": {"pbf": "https://x/europe.osm.pbf",
                                                    "bz2": "https://x/europe.osm.bz2"}}},
        {"type": "Feature", "properties": {"id": "monaco", "parent": "europe", "name": "Monaco",
                                           "iso3166-1:alpha2": ["MC"],
                                           "urls": {"pbf": "https://x/monaco.osm.pbf"}}},
    ]
    with open(f"{folder}/index.json", "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh)
    cat = R.clean_catalog(read_catalog_file(spark, f"{folder}/index.json"))
    rows = {r.region_id: r for r in cat.collect()}
    assert rows["europe"].parent == "" and rows["europe"].country_codes == []
    assert rows["monaco"].position == 1 and rows["monaco"].country_codes == ["MC"]
    assert rows["monaco"].bz2_url is None
