FROM clean_frequencies
