"""Structured Streaming jobs.

Each ``start_...`` function takes an input stream, an output, a checkpoint directory and an optional
trigger ``interval`` such as ``"30 seconds"``. Without an interval, the job processes all available
data and stops. Restarting with the same checkpoint resumes where it left off.

No job sets a watermark on frame time. Camera clocks can run weeks ahead and clips can arrive days
late, so a watermark would drop valid frames. State that late data may update is stored in tables.
"""
