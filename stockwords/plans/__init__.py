"""End-to-end jobs: the word ranking and the headline index, and their variants."""
