"""Feed sources: archives, landing directories and stores of loaded feeds."""
