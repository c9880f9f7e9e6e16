"""Operators for preparing language-model training data from crawled text.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables and ``expressions`` has shared column helpers.
"""
