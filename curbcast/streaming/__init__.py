"""Structured Streaming jobs that update tables as new files arrive.

None of them uses a watermark. Trips can arrive days late and must still be counted, and a single
bad meter timestamp in the year 2088 would advance a watermark past every valid trip. Instead,
state is bounded by each stream's configured period and holds only aggregates, never raw trips.
"""
