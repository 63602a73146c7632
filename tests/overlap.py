"""Run the cases of a parametrized test concurrently.

On inputs this small, Spark spends most of its time planning and scheduling on one thread, so running
a few cases at once makes the suite several times faster. Each case still passes or fails independently.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_CASES = 4

_OUTCOME_KEY = pytest.StashKey[Future]()


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> None:
    """Report the outcome of ``check(**params)`` for the current test case.

    The first call runs all selected cases of the test in a thread pool; later calls reuse the stashed results.
    """
    if _OUTCOME_KEY not in request.node.stash:
        with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
            for case in request.session.items:
                if case.function is request.function:
                    case.stash[_OUTCOME_KEY] = pool.submit(
                        check, **case.callspec.params
                    )
    request.node.stash[_OUTCOME_KEY].result()
