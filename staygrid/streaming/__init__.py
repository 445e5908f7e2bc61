"""File-source streaming jobs that incrementally update warehouse tables.

Redeliveries and corrections can arrive arbitrarily late and must still be handled, so no watermark could safely
evict state. State is therefore stored in partitioned tables rather than the executors' state stores, where it
would grow without bound. Each micro-batch reads only the affected partitions and writes only the changed rows.
"""
