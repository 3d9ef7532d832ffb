"""Recommenders: each is fitted once and then scores any number of users in one job."""
