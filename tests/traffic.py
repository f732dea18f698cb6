"""Measure the shuffle write size of an action in a local Spark session."""

from contextlib import suppress
from pathlib import Path
from threading import Event, Thread


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written by ``action``, polling while it runs because Spark deletes used files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    local_dirs, file_sizes, stop_event = list(map(Path, local_dirs)), {}, Event()

    def record_file_sizes():
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size

    def poll_file_sizes():
        while not stop_event.wait(0.2):
            record_file_sizes()

    record_file_sizes()
    existing_files = set(file_sizes)
    polling_thread = Thread(target=poll_file_sizes)
    polling_thread.start()
    try:
        action()
    finally:
        stop_event.set()
        polling_thread.join()
    record_file_sizes()
    return sum(size for file, size in file_sizes.items() if file not in existing_files)
