"""Structured Streaming jobs that incrementally update tables as files arrive.

Exports arrive out of order, sometimes weeks late, and late rows must not be dropped. The jobs
therefore set no watermarks and keep their state in RocksDB or in tables rather than on the heap.
"""
