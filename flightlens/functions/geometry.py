"""3D vectors represented as three columns. Angles are in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.columns import ColumnOrName, as_column

GRAVITY = 9.81


def _rotate_2d(
    first: Column, second: Column, degrees: ColumnOrName
) -> tuple[Column, Column]:
    """Rotate a 2D point from the first axis towards the second."""
    angle = F.radians(degrees)
    cos, sin = F.cos(angle), F.sin(angle)
    return first * cos - second * sin, first * sin + second * cos


class Vector(NamedTuple):
    """A 3D vector with one expression per component, so Spark computes only the selected components."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(
        cls, x: ColumnOrName = "x", y: ColumnOrName = "y", z: ColumnOrName = "z"
    ) -> "Vector":
        """Create a vector from three columns."""
        return cls(as_column(x), as_column(y), as_column(z))

    def length(self) -> Column:
        """Return the Euclidean norm."""
        return F.sqrt(self.x * self.x + self.y * self.y + self.z * self.z)

    def about_x(self, degrees: ColumnOrName) -> "Vector":
        """Rotate the vector about the X (longitudinal) axis."""
        y, z = _rotate_2d(self.y, self.z, degrees)
        return Vector(self.x, y, z)

    def about_y(self, degrees: ColumnOrName) -> "Vector":
        """Rotate the vector about the Y (lateral) axis."""
        z, x = _rotate_2d(self.z, self.x, degrees)
        return Vector(x, self.y, z)

    def about_z(self, degrees: ColumnOrName) -> "Vector":
        """Rotate the vector about the Z (vertical) axis."""
        x, y = _rotate_2d(self.x, self.y, degrees)
        return Vector(x, y, self.z)

    def rotated(
        self, roll: ColumnOrName, pitch: ColumnOrName, yaw: ColumnOrName
    ) -> "Vector":
        """Rotate the vector about X by roll, then about Y by pitch, then about Z by yaw."""
        return self.about_x(roll).about_y(pitch).about_z(yaw)

    def named(self, prefix: str = "") -> dict[str, Column]:
        """Return the components keyed by column name, for use with ``withColumns``."""
        return {prefix + axis: component for axis, component in self._asdict().items()}
