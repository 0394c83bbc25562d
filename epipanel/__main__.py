from epipanel.cli import main

main()
