"""Accounts and their sessions: registration, login, logout, authorization, migration and integrity checks."""
