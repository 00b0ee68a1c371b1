import threading

from streamtables.__main__ import main
from streamtables.jobs import JOBS
from streamtables.streaming import service


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_a_job(spark, small_dir, scratch, capsys):
    assert main(["run", "count_by_key", small_dir, "--show", "2", "--out", f"{scratch}/counts"]) == 0
    assert spark.read.parquet(f"{scratch}/counts").count() > 0


def test_serve_until_stopped(spark, small_dir, scratch):
    spark.createDataFrame([('{"id_str":"1","text":"made up"}',)], "value string").write.text(f"{scratch}/landing/0")
    running = threading.Thread(target=main, args=(["serve", f"{scratch}/landing/*", small_dir, "--work", f"{scratch}/work"],))
    running.start()
    while running.is_alive() and len(spark.streams.active) < 3:
        running.join(0.5)
    running.join(5)
    assert running.is_alive()
    assert main(["stop", "--work", f"{scratch}/work"]) == 0
    running.join(120)
    assert not running.is_alive() and service.feed_documents(spark, f"{scratch}/work").count() == 0
