import pytest

from cotally.llm.__main__ import main
from tests.support import collect_sorted_rows, write_table


def test_cli_is_idempotent_and_reports_missing_table(spark, tmp_path, capsys):
    write_table(
        tmp_path,
        "documents",
        [(1, "a", None, None), (2, "a", None, None), (3, "b", None, None)],
    )
    files_after_run = []
    for _ in range(2):
        main(["exact_copies", str(tmp_path), f"{tmp_path}/out"])
        files_after_run.append(set(tmp_path.rglob("*")))
    assert files_after_run[0] == files_after_run[1]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "keep_id")
    ) == [(1, 2), (2, 2), (3, 3)]
    with pytest.raises(SystemExit):
        main(["quality_scores", str(tmp_path), f"{tmp_path}/scores"])
    assert "labels.parquet" in capsys.readouterr().err
