import os
import subprocess
import sys
from pathlib import Path

import shelfspark
from shelfspark.llm.__main__ import main


def test_query_writes_result_and_cleans_up_checkpoints(
    spark, corpus_dir, texts, checkpoint_dir, monkeypatch
):
    monkeypatch.setattr("shelfspark.llm.__main__.build_session", lambda master: spark)
    main(["exact_copy_groups", corpus_dir, f"{checkpoint_dir}/result"])
    assert spark.read.parquet(f"{checkpoint_dir}/result").count() == len(texts)
    assert [path.name for path in checkpoint_dir.iterdir()] == ["result"]


def test_queries_run_without_package_installed_on_workers(test_data, tmp_path):
    queries = ("stored_token_ids", "infilling_report", "importance_draw")
    script = (
        f"import sys; sys.path.append({str(Path(shelfspark.__file__).parents[1])!r})\n"
        "from shelfspark.llm.__main__ import main\n"
        f"for query in {queries}: main(['--master', 'local[2]', query, {str(test_data / 'sf0.001')!r}, query])"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=900
    )
    assert all((tmp_path / query / "_SUCCESS").exists() for query in queries)
