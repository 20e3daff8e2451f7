"""Regression trees: depth-limited trees and forests, and fully grown extra trees."""
