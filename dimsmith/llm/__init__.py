"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface and a
``run_<name>(spark, source_dir)`` function that applies it to the tables of a
folder. ``textkernel`` and ``frames`` hold what several of them share.
"""
