"""Individual data preparation steps, each applied to a full raw table.

Jobs chain many of these steps. Run one in isolation on real data to test a new rule or debug
unexpected output.
"""
