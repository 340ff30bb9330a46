"""Jobs for user profiles and activity."""
