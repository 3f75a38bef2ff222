"""Format conversations with text, image, audio and document parts as training text with a loss mask."""
