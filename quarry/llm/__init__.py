"""Operators that turn a raw text corpus into training data.

Each module holds one operator as plain functions over DataFrames (mixing,
deduplication, redaction, classification, packing and so on) and one job that
applies it to a folder of tables with production settings.
"""
