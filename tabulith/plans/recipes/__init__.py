"""Searches and updates on a graph of recipes, authors, ingredients, collections and diet types."""
