from placeframe.operators import regions as R

CATALOG = ("position int, region_id string, parent string, name string, "
           "country_codes array<string>, pbf_url string, bz2_url string")
REQUESTS = "request_id bigint, requested_at timestamp, command string, term string, " \
           "zone string, format string"


def frames(spark):
    cat = spark.createDataFrame([
        (0, "", "", "", None, "", None),
        (1, "europe", None, "Europe", None, "u/europe.pbf", "u/europe.bz2"),
        (2, "france", "europe", "France", ["FR"], "u/france.pbf", "u/france.bz2"),
        (3, "alsace", "france", "Alsace ", None, "u/alsace.pbf", None),
        (4, "france", "europe", "France again", None, "u/f2.pbf", None),
        (5, "ſun", "", "Sun", None, "u/sun.pbf", None),
    ], CATALOG)
    req = spark.createDataFrame([
        (1, None, "list", "EUROPE", None, None), (2, None, "list", "euro", None, None),
        (3, None, "list", "", None, None), (4, None, "list", None, None, None),
        (5, None, "list", "sun", None, None), (6, None, "list", "ſun", None, None),
        (10, None, "download", None, "France", None), (11, None, "download", None, "france", "bz2"),
        (12, None, "download", None, "", None), (13, None, "download", None, "x", None),
        (14, None, "download", None, "france", "zip"), (15, None, "download", None, "alsace",
                                                        "bz2"),
        (16, None, "download", None, "france", None),
    ], REQUESTS)
    return req, cat


def test_list(spark):
    req, cat = frames(spark)
    matches, errors = R.region_list(req, cat)
    got = sorted((r.request_id, r.position) for r in matches.collect())
    assert got == [(1, 1), (1, 2), (1, 4), (5, 5), (6, 5)]
    assert sorted(r.request_id for r in errors.collect()) == [3, 4]


def test_lookup_and_download(spark):
    req, cat = frames(spark)
    lk = {r.request_id: r for r in R.region_lookup(req, cat).collect()}
    assert lk[10].position is None and lk[11].position == 2 and lk[12].region_id is None
    dl = {r.request_id: (r.format_used, r.file_name, r.url, r.status)
          for r in R.region_download(req, cat).collect()}
    assert dl[11] == ("bz2", "france.osm.bz2", "u/france.bz2", "ok")
    assert dl[16] == ("pbf", "france.osm.pbf", "u/france.pbf", "ok")
    assert dl[10][3] == "unknown zone" and dl[12][3] == "empty zone"
    assert dl[13][3] == "unknown zone" and dl[14] == (None, None, None, "unknown format")
    assert dl[15] == ("bz2", None, None, "no url")


def test_catalog_clean(spark):
    _req, cat = frames(spark)
    rows = R.clean_catalog(cat).orderBy("position").collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].parent == "" and rows[0].country_codes == [] and rows[2].name == "Alsace "
