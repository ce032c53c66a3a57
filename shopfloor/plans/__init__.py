"""The jobs: reports, hierarchy and catalogue roll-ups, corrections and business rules.

Every job is a function of a ``Tables`` bundle (or of a session and a folder of
Parquet tables) returning a lazy DataFrame.
"""
