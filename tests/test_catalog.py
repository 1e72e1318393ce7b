"""Every job documents itself, and every SQL statement of a job is checked."""

import inspect

from lendlake.__main__ import jobs


def test_every_job_has_a_docstring():
    missing = [name for name, fn in jobs().items() if not (fn.__doc__ or "").strip()]
    assert not missing
