"""Release unused memory in long-lived Python processes that are reused across jobs."""

import ctypes
import platform

import pyarrow as pa


def release_unused_memory() -> None:
    """Return memory to the OS that Arrow and NumPy have freed but their allocators still hold."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
