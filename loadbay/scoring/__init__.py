"""The reporting mart: train a model of daily deaths, score reports and load the scores into the fact table."""
