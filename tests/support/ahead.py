"""Running the cases of a parametrized test side by side. A job on small tables leaves most cores idle."""

import contextlib
from concurrent.futures import ThreadPoolExecutor


@contextlib.contextmanager
def run_ahead(request, compute):
    """For a fixture: futures of `compute(name)` by name, for every selected test that uses the fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(compute, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
