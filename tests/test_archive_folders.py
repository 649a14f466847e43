"""Listing a real archive folder."""

from pathlib import Path

from tickframe.plans.archive_jobs import index_archive


def test_a_folder_tree_is_indexed_exactly(spark, tmp_path):
    trade = "ct_20110502.sas7bdat"
    kept = [f"taq.2011/taq1105/sasdata/{name}" for name in (trade, "cq_20110502.sas7bdat", ".hidden", "_x", "a b+c%20\u00e9.lst")]
    kept += [f"_old/.m/sasdata/{trade}"]
    other = [trade, f"taq.2011/{trade}", f"taq.2011/taq1105/{trade}", f"taq.2011/taq1105/SASDATA/{trade}", f"taq.2011/taq1105/sasdata/more/{trade}"]
    for path in kept + other:
        file = Path(tmp_path, "arch", path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(path)
    Path(tmp_path, "arch/taq.2012/taq1201/sasdata").mkdir(parents=True)
    got = index_archive(spark, f"{tmp_path}/arch", f"{tmp_path}/manifest").collect()
    assert {tuple(r) for r in got} == {(f"/arch/{p}", len(p.encode()), p.endswith("/" + trade)) for p in kept} and len(got) == len(kept)
    lines = spark.read.text(f"{tmp_path}/manifest").collect()
    assert [r.value for r in lines] == [f"/arch/_old/.m/sasdata/{trade}", f"/arch/taq.2011/taq1105/sasdata/{trade}"]
