"""Models trained on the logs to decide whom to call and when, and to interpret text.

Each model aggregates its training examples into distinct weighted rows before iterative fitting, so
the raw logs are scanned a fixed number of times regardless of the iteration count.
"""
