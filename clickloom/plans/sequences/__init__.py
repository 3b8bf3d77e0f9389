"""Behaviour sequence jobs: history building, sessionisation, embedding lookup and pooling."""
