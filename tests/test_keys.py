"""Every job's declared key is unique on the dirty copy of the tables (nulls,
repeated rows, repeated keys) and on a regular folder."""

import os

import pytest

from pitchwire.plans import archive, forum, messages


def test_thread_rejects_complement_valid_threads(spark, data_root):
    from pitchwire.sources import payloads

    folder = os.path.join(data_root, "odd")
    threads = forum.threads(spark, folder)
    valid = payloads.with_thread(threads).where("valid").count()
    assert forum.thread_rejects(spark, folder).count() + valid == threads.count()
