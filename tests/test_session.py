import zipfile

from streamtables.session import _package_archive, new_run_dir, work_root


def test_archive_holds_every_module():
    names = set(zipfile.ZipFile(_package_archive()).namelist())
    for module in ("streamtables/__init__.py", "streamtables/plans/word_count.py", "streamtables/streaming/bank_balance.py"):
        assert module in names
    assert not any(n.endswith(".pyc") for n in names)


def test_run_dirs_are_fresh_and_below_the_work_root(spark):
    root = work_root(spark)
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(root + "/job/")
