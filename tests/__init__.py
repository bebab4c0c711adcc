"""Test suite for ledgermart."""
