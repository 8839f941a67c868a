"""Loaded tables hold the rows of their own source alone, however often and in whatever order they are loaded."""
from ferrule.sources import files


def test_point_files_by_name_and_by_folder(spark, tmp_path):
    (tmp_path / "named").mkdir()
    (tmp_path / "named" / "reg_train.txt").write_text("1.5  2\n\n")
    (tmp_path / "named" / "cls_test.txt").write_text("1 2 -1\n")
    folder = tmp_path / "folders" / "dataset=reg" / "sheet=7"
    folder.mkdir(parents=True)
    (folder / "part-0.txt").write_text("3 4\n")
    named = files.read_point_files(spark, str(tmp_path / "named")).collect()
    assert {tuple(r) for r in named} == {("reg", "train", 1.5, None, 2.0), ("cls", "test", 1.0, 2.0, -1.0)}
    assert [tuple(r) for r in files.read_point_files(spark, str(tmp_path / "folders")).collect()] == [("reg", "7", 3.0, None, 4.0)]


def test_workbooks_are_read_back_as_written(spark, tmp_path):
    rows = [(2, "a", "x < y & z", None), (1, "a", None, 0.1), (3, "b", "ü", -2.5)]
    df = spark.createDataFrame(rows, "id long, sheet string, note string, size double")
    files.write_workbooks(df, str(tmp_path), "sheet", "id")
    assert sorted(p.name for p in tmp_path.iterdir() if p.suffix == ".xlsx") == ["a.xlsx", "b.xlsx"]
    assert {tuple(r) for r in files.read_workbooks(spark, str(tmp_path), df.schema).collect()} == set(rows)
