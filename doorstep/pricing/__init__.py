"""The price model: features, category encodings, boosted trees and their evaluation."""
