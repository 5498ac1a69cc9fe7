"""Tests for the text operators. All texts, insults, pages and addresses used here are synthetic."""
