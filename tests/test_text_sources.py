"""Delimited-text readers: made-up files with empty fields, accented titles, quotes and zip codes."""

from reckon.sources.text import read_click_log, read_labeled_csv, read_rating_tables


def test_click_log_reads_empty_fields_as_null(spark, tmp_path):
    # made-up click rows: one with every field, one with empty numeric and categorical fields
    full = ["1", *[str(i - 3) for i in range(13)], *[f"{i:08x}" for i in range(26)]]
    sparse = ["0", "", "-7", *[""] * 11, *([""] * 25 + ["0000abcd"])]
    (tmp_path / "clicks.txt").write_text("\t".join(full) + "\n" + "\t".join(sparse) + "\n")
    rows = read_click_log(spark, str(tmp_path / "clicks.txt")).orderBy("label").collect()
    assert len(rows) == 2 and len(rows[0]) == 40
    assert rows[0]["label"] == 0 and rows[0]["i1"] is None and rows[0]["i2"] == -7 and rows[0]["c1"] is None
    assert rows[0]["c26"] == "0000abcd"
    assert rows[1]["i1"] == -3 and rows[1]["c2"] == "00000001"


def test_rating_tables_keep_quotes_accents_and_zip_codes(spark, tmp_path):
    # made-up catalogue, viewers and ratings in the double-colon layout
    (tmp_path / "ratings.dat").write_text("1::10::5::978300760\n2::11::3::978302109\n")
    (tmp_path / "users.dat").write_text("1::F::1::10::01234\n2::M::56::16::70072-1234\n")
    (tmp_path / "movies.dat").write_bytes(
        "10::Misérables, Les (1995)::Drama|Musical\n11::\"Great\" Escape: Part 2 (1999)::Action\n"
        .encode("iso-8859-1"))
    ratings, users, movies = read_rating_tables(spark, str(tmp_path))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 10, 5, 978300760), (2, 11, 3, 978302109)]
    assert {r["user_id"]: r["zip_code"] for r in users.collect()} == {1: "01234", 2: "70072-1234"}
    titles = {r["movie_id"]: (r["title"], r["genres"]) for r in movies.collect()}
    assert titles == {10: ("Misérables, Les (1995)", "Drama|Musical"),
                      11: ("\"Great\" Escape: Part 2 (1999)", "Action")}


def test_labeled_csv_with_intercept(spark, tmp_path):
    (tmp_path / "points.txt").write_text("34.62,78.02,0\n60.18,86.31,1\n")
    df = read_labeled_csv(spark, str(tmp_path / "points.txt"), ["exam_1", "exam_2"], "admitted", intercept=True)
    assert df.columns == ["ones", "exam_1", "exam_2", "admitted"]
    assert sorted(tuple(r) for r in df.collect()) == [(1.0, 34.62, 78.02, 0), (1.0, 60.18, 86.31, 1)]
