"""The retail jobs: cleaning, dimension and fact loads, reports and runs."""
