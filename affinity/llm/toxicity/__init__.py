"""Toxicity scoring with a bidirectional recurrent network over sliding windows of text."""
