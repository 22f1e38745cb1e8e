"""Per-host rate limiting for a task's requests, so that a throttled host does not block the others."""

import heapq
import math
import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from datetime import timezone
from email.utils import parsedate_to_datetime
from time import sleep, time

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class HostQueue:
    """A request queue for one host. Requests start `interval` seconds apart, with at most `connections` in flight.

    `waiting` holds (earliest start time, request index) pairs. Times are epoch seconds.
    """

    interval: float
    connections: int
    waiting: deque[tuple[float, int]] = field(default_factory=deque)
    free_at: float = 0.0

    @property
    def next_turn(self) -> float:
        return max(self.free_at, self.waiting[0][0]) if self.waiting else math.inf


def send_rate_limited(
    queues: Sequence[HostQueue],
    send: Callable[[int], dict],
    max_workers: int,
    window_seconds: float,
) -> Iterator[tuple[int, dict]]:
    """Send the requests that can start within `window_seconds`, yielding (request index, response) as each completes.

    A response's `resume_at` pauses its host queue, and is updated to the time at which that queue may resume.
    A waiting queue does not occupy a thread.
    """
    deadline, in_flight = time() + window_seconds, {}
    free_slots = [
        (queue.next_turn, queue_idx)
        for queue_idx, queue in enumerate(queues)
        for _ in range(queue.connections)
    ]
    heapq.heapify(free_slots)
    with ThreadPoolExecutor(max_workers) as pool:
        while (
            can_start := free_slots
            and len(in_flight) < max_workers
            and max(free_slots[0][0], time()) <= deadline
        ) or in_flight:
            delay = max(free_slots[0][0] - time(), 0) if can_start else None
            if not in_flight:
                sleep(delay)
            if completed := wait(in_flight, delay, FIRST_COMPLETED).done:
                for future in completed:
                    (queue_idx, request_idx), response = (
                        in_flight.pop(future),
                        future.result(),
                    )
                    queues[queue_idx].free_at = max(
                        queues[queue_idx].free_at, response["resume_at"]
                    )
                    heapq.heappush(free_slots, (queues[queue_idx].next_turn, queue_idx))
                    yield request_idx, response | {
                        "resume_at": queues[queue_idx].free_at
                    }
                continue
            _, queue_idx = heapq.heappop(free_slots)
            if queues[queue_idx].next_turn > time():
                heapq.heappush(free_slots, (queues[queue_idx].next_turn, queue_idx))
            else:
                _, request_idx = queues[queue_idx].waiting.popleft()
                queues[queue_idx].free_at = time() + queues[queue_idx].interval
                in_flight[pool.submit(send, request_idx)] = queue_idx, request_idx


def parse_retry_after(retry_after: str | None) -> float:
    """Parse a `Retry-After` header (seconds or HTTP date) into a delay in seconds, or 0 if missing or invalid."""
    retry_after = (retry_after or "").strip()
    if retry_after.isascii() and retry_after.isdigit():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except ValueError:
        return 0.0
    return max(
        retry_at.replace(tzinfo=retry_at.tzinfo or timezone.utc).timestamp() - time(),
        0.0,
    )
