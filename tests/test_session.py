"""The shared folder of a session without settings, and jobs whose tables are too large to broadcast."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from textlode import session
from textlode.plans import films, lexicon, news


def test_a_plain_local_session_finds_a_shared_folder(scratch):
    code = "from textlode.session import build_session, job_dir; s = build_session('local[1]'); s.range(3).write.parquet(job_dir(s, 'x')); print(s.range(3).checkpoint().count())"
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_CONF")} | {"PYTHONPATH": os.getcwd()}
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=env, timeout=300, check=True)
    assert done.stdout.split()[-1] == "3"


@pytest.mark.parametrize("job", [films.read_ratings_validated, films.similar_films, lexicon.taxonomy_similarity, lexicon.split_unknown_words, news.label_unlabelled_news], ids=lambda j: j.__name__)
def test_large_tables_are_joined_without_a_broadcast(spark, sf001, scratch, monkeypatch, job):
    run = lambda n: sorted(map(repr, job(spark, sf001, **({"out_dir": os.path.join(scratch, n)} if "out_dir" in job.__code__.co_varnames else {})).collect()))
    want = run("small")
    monkeypatch.setattr(session, "DEFAULT_BROADCAST_ROWS", 1)
    assert run("large") == want
